"""Order, payment and buyer analysis over a warehouse or Parquet source tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallhouse.functions.numbers import divide_as_double, total
from stallhouse.model import rules, star
from stallhouse.model.catalog import open_model

# 2^14 registers keep a sketch within 8 KB and its standard error below 1%.
_SKETCH_PRECISION = 14
_APPROX_DISTINCT_COLUMNS = {
    "approx_orders": "order_id",
    "approx_buyers": "customer_unique_id",
    "approx_products": "product_key",
    "approx_sellers": "seller_key",
}


def order_single_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per order from all four fact tables, aggregated to order grain before joining."""
    tables = open_model(spark, folder)
    items = (
        star.order_items(tables)
        .groupBy("order_id")
        .agg(
            F.expr("INT(count(*)) AS items"),
            F.expr(f"sum(price) FILTER (WHERE {rules.VALID_ITEM}) AS revenue"),
        )
    )
    payments = (
        star.payments(tables)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("payments"),
            F.expr(f"sum(payment_value) FILTER (WHERE {rules.VALID_PAYMENT}) AS paid"),
        )
    )
    reviews = (
        star.reviews(tables)
        .groupBy("order_id")
        .agg(
            F.count_distinct("review_id").alias("reviews"),
            F.min("review_score").alias("lowest_review_score"),
        )
    )
    return (
        star.orders(tables, "customer", "status")
        .join(items, "order_id", "left")
        .join(payments, "order_id", "left")
        .join(reviews, "order_id", "left")
        .select(
            "order_id",
            "customer_unique_id",
            "customer_region",
            "order_status",
            "delivery_performance_status",
            "delay_days",
            F.zeroifnull("items").alias("item_count"),
            F.zeroifnull("revenue").alias("valid_revenue"),
            F.zeroifnull("payments").alias("payment_count"),
            F.zeroifnull("paid").alias("paid_value"),
            F.zeroifnull("reviews").alias("review_count"),
            "lowest_review_score",
        )
    )


def payment_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each payment type and installment band's share of valid payment value per purchase month."""
    month_keys = [
        F.year("purchase_date").alias("year"),
        F.month("purchase_date").alias("month"),
    ]
    month_total = F.sum("total_payment_value").over(Window.partitionBy("year", "month"))
    return (
        star.payments(open_model(spark, folder), "payment_type")
        .filter(rules.VALID_PAYMENT)
        .groupBy(*month_keys, "payment_type", "installment_band")
        .agg(
            F.count("*").alias("payment_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.sum("payment_value").alias("total_payment_value"),
        )
        .withColumn("month_total", month_total)
        .withColumn(
            "value_share", divide_as_double("total_payment_value", "month_total")
        )
        .drop("month_total")
    )


def repeat_buyer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly buyer retention for each first-purchase-month cohort.

    Buyers are tracked across customer ids. Orders are pre-aggregated to one row per buyer and
    month, so high-volume buyers such as resellers do not skew the window partitions.
    """
    active_months = (
        star.deliveries(open_model(spark, folder), "customer")
        .filter("customer_unique_id IS NOT NULL AND purchase_date IS NOT NULL")
        .groupBy("customer_unique_id", F.trunc("purchase_date", "month").alias("month"))
        .agg(F.count("*").alias("orders"), F.sum("total_order_value").alias("value"))
    )
    # Every member buys in the cohort's first month, so the maximum buyer count is the cohort size.
    cohort_size = F.max("buyer_count").over(Window.partitionBy("cohort_month"))
    return (
        active_months.withColumn(
            "cohort_month",
            F.min("month").over(Window.partitionBy("customer_unique_id")),
        )
        .groupBy(
            "cohort_month",
            F.expr("INT(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(
            F.count("*").alias("buyer_count"),
            F.sum("orders").alias("order_count"),
            total("value").alias("total_order_value"),
        )
        .withColumn("retention_rate", F.col("buyer_count") / cohort_size)
    )


def approx_distinct_sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct orders, buyers, products and sellers by month, region, both and overall.

    Items are scanned once to build HyperLogLog sketches per month and region, which are then merged.
    """
    group_keys = ["year", "month", "customer_region"]
    sketches = [
        F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), _SKETCH_PRECISION
        ).alias(name)
        for name, column in _APPROX_DISTINCT_COLUMNS.items()
    ]
    level_expr = """CASE grouping_id()
        WHEN 0 THEN 'month_region' WHEN 1 THEN 'month' WHEN 6 THEN 'region' ELSE 'total'
    END"""
    return (
        star.sales(open_model(spark, folder), "customer", "product_key", "seller_key")
        .withColumns(
            {"year": F.year("purchase_date"), "month": F.month("purchase_date")}
        )
        .groupBy(*group_keys)
        .agg(F.count("*").alias("items"), *sketches)
        .groupingSets(
            [group_keys, ["year", "month"], ["customer_region"], []], *group_keys
        )
        .agg(
            F.expr(level_expr).alias("level"),
            F.sum("items").alias("order_item_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in _APPROX_DISTINCT_COLUMNS
            ),
        )
        .select("level", *group_keys, "order_item_count", *_APPROX_DISTINCT_COLUMNS)
    )
