"""The six dimension tables of the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse.functions.dates import date_key, month_name
from stallhouse.functions.text import first_match
from stallhouse.model import rules
from stallhouse.operators.history import create_initial_versions
from stallhouse.operators.joins import union_all
from stallhouse.operators.keys import with_surrogate_key
from stallhouse.operators.packing import pack_ids, unpack_ids

_NAME_WIDTH = 9
_VALID_FROM = f"coalesce(first_sale, {rules.HISTORY_START})"


def dim_date(*tables: DataFrame) -> DataFrame:
    """Return one row per calendar date found in the timestamp columns of the given tables."""

    def extract_dates(df: DataFrame) -> DataFrame:
        dates_sql = ", ".join(
            f"DATE({name})" for name, dtype in df.dtypes if dtype == "timestamp_ntz"
        )
        return df.selectExpr(f"explode(array({dates_sql})) AS full_date")

    distinct_dates = (
        union_all(map(extract_dates, tables)).filter("full_date IS NOT NULL").distinct()
    )
    return distinct_dates.select(
        date_key("full_date").alias("date_sk"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.rpad(month_name("full_date"), _NAME_WIDTH, " ").alias("month_name"),
        F.day("full_date").alias("day"),
        F.expr("weekday(full_date) + 1 AS day_of_week"),
        F.rpad(F.date_format("full_date", "EEEE"), _NAME_WIDTH, " ").alias(
            "weekday_name"
        ),
        F.expr("weekday(full_date) >= 5 AS is_weekend"),
    )


def dim_customer(customers: DataFrame) -> DataFrame:
    """Return one row per customer ID. A person gets a new customer ID with each order."""
    return with_surrogate_key(customers, "customer_sk", ["customer_id"])


def dim_product(products: DataFrame, sold_items: DataFrame) -> DataFrame:
    """Build the initial SCD2 version of each product, valid from its first sale."""
    first_sales = (
        pack_ids(sold_items)
        .groupBy("product_id")
        .agg(F.min("purchase_date").alias("first_sale"))
    )
    joined_df = unpack_ids(pack_ids(products).join(first_sales, "product_id", "left"))
    versions = create_initial_versions(
        joined_df, rules.PRODUCT_SCD2_COLUMNS, F.expr(_VALID_FROM)
    )
    return with_surrogate_key(versions.drop("first_sale"), "product_sk", ["product_id"])


def dim_seller(sellers: DataFrame, sold_items: DataFrame) -> DataFrame:
    """Build each seller's initial SCD2 version, segmented on all sales and valid from the first."""
    sales_metrics = (
        unpack_ids(sold_items)
        .groupBy("seller_id")
        .agg(
            F.min("purchase_date").alias("first_sale"),
            F.sum("price").alias("revenue"),
            F.expr("count_if(is_late_delivery) / count(*) AS late_share"),
        )
    )
    segment = first_match(rules.PERFORMANCE_SEGMENTS).alias(
        "seller_performance_segment"
    )
    joined_df = sellers.join(sales_metrics, "seller_id", "left")
    segmented_sellers = joined_df.select(*sellers.columns, segment, "first_sale")
    versions = create_initial_versions(
        segmented_sellers, rules.SELLER_SCD2_COLUMNS, F.expr(_VALID_FROM)
    )
    return with_surrogate_key(versions.drop("first_sale"), "seller_sk", ["seller_id"])


def dim_order_status(orders: DataFrame) -> DataFrame:
    """Return one row per distinct order status, with its description."""
    conditions = {
        label: f"order_status = '{code}'"
        for code, label in rules.STATUS_DESCRIPTIONS.items()
    }
    description = first_match(conditions | {rules.UNKNOWN_STATUS: rules.OTHERWISE})
    statuses = (
        orders.filter("order_status IS NOT NULL").select("order_status").distinct()
    )
    dimension = statuses.withColumn("order_status_description", description)
    return with_surrogate_key(dimension, "order_status_sk", ["order_status"])


def dim_payment_type(payments: DataFrame) -> DataFrame:
    """Return one row per distinct combination of payment type and installment band."""
    key = ["payment_type", "installment_band"]
    return with_surrogate_key(payments.select(*key).distinct(), "payment_type_sk", key)
