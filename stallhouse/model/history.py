"""SCD2 history for products and sellers, with point-in-time lookups for each sale."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallhouse.functions.numbers import total
from stallhouse.functions.text import first_match
from stallhouse.model import rules, staging
from stallhouse.operators.history import as_of, replay_scd2_updates, build_versions
from stallhouse.operators.joins import lookup_join, union_all
from stallhouse.operators.keys import with_surrogate_key
from stallhouse.sources.schemas import Tables

ITEM_COLUMNS = ("order_id", "order_item_id", "purchase_date", "product_id", "seller_id")
_VALIDITY_COLUMNS = ("valid_from", "valid_to")


def product_changes(updates: DataFrame, tables: Tables) -> DataFrame:
    """Conform product updates to the product dimension schema."""
    translation = tables["raw_category_translation"].select(
        "product_category_name", "product_category_name_english"
    )
    cleaned = staging.clean_products(updates, translation)
    return cleaned.withColumnRenamed("change_date", "valid_from")


def seller_changes(updates: DataFrame, _: Tables) -> DataFrame:
    """Conform address updates to the seller dimension schema, excluding the performance segment.

    An update keeps the seller's segment at that time; sellers found only in the feed have none.
    """
    return staging.clean_sellers(updates).withColumnRenamed("change_date", "valid_from")


def product_history(tables: Tables) -> DataFrame:
    """Return the SCD2 history of each product's category, weight band and size band.

    A stored dimension already contains this history, up to the last merged update.
    """
    if "dim_product" in tables:
        return tables["dim_product"]
    changes = product_changes(tables["product_updates"], tables)
    return replay_scd2_updates(
        tables["dim_product"], changes, "product_id", rules.PRODUCT_SCD2_COLUMNS
    )


def seller_region_history(tables: Tables) -> DataFrame:
    """Return the SCD2 history of each seller's region, using the stored dimension if present."""
    if "dim_seller" in tables:
        return tables["dim_seller"]
    changes = staging.clean_sellers(tables["seller_updates"]).selectExpr(
        "update_id", "change_date AS valid_from", "seller_id", "seller_region"
    )
    return replay_scd2_updates(
        tables["dim_seller"], changes, "seller_id", ["seller_region"]
    )


def seller_segment_history(tables: Tables) -> DataFrame:
    """Backfill each seller's performance segment from cumulative sales after each sales month."""
    sellers = tables["dim_seller"].filter("is_initial")
    next_month = F.expr("add_months(trunc(purchase_date, 'month'), 1) AS valid_from")
    monthly_sales = (
        tables["sold_items"]
        .filter("seller_id IS NOT NULL AND purchase_date IS NOT NULL")
        .groupBy("seller_id", next_month)
        .agg(
            F.sum("price").alias("revenue"),
            F.count("*").alias("items"),
            F.count_if("is_late_delivery").alias("late_items"),
        )
    )
    # The seller's dimension row sorts first and has no sales; its region is forward-filled.
    cumulative_window = Window.partitionBy("seller_id").orderBy("valid_from")
    segments = (
        union_all(
            [sellers.select("seller_id", "valid_from", "seller_region"), monthly_sales]
        )
        .withColumns(
            {
                "seller_region": F.max("seller_region").over(cumulative_window),
                "revenue": F.sum("revenue").over(cumulative_window),
                "late_share": F.sum("late_items").over(cumulative_window)
                / F.sum("items").over(cumulative_window),
            }
        )
        .filter("seller_region IS NOT NULL")
        .withColumn(
            "seller_performance_segment", first_match(rules.PERFORMANCE_SEGMENTS)
        )
    )
    versions = build_versions(segments, "seller_id", rules.SELLER_SCD2_COLUMNS).select(
        "seller_id",
        "seller_performance_segment",
        *_VALIDITY_COLUMNS,
        "is_current",
        "record_hash",
    )
    return with_surrogate_key(versions, "seller_sk", ["seller_id", "valid_from"])


def get_items_as_of_purchase(tables: Tables) -> DataFrame:
    """Join each item to the product and seller versions valid on its purchase date."""
    items = tables["sold_items"].select(*ITEM_COLUMNS)
    categories = tables["product_history"].selectExpr(
        "product_id",
        *_VALIDITY_COLUMNS,
        "valid_from AS product_valid_from",
        "product_category_name_english",
    )
    regions = tables["seller_region_history"].select(
        "seller_id", *_VALIDITY_COLUMNS, "seller_region"
    )
    segments = tables["seller_segment_history"].select(
        "seller_id", *_VALIDITY_COLUMNS, "seller_performance_segment"
    )
    result = items
    for key, histories in {
        "product_id": [categories],
        "seller_id": [regions, segments],
    }.items():
        key_dates = items.select(key, "purchase_date").distinct()
        result = lookup_join(
            result,
            as_of(key_dates, key, "purchase_date", *histories),
            key,
            "purchase_date",
        )
    return result


def revenue_by_historic_category(tables: Tables) -> DataFrame:
    """Aggregate yearly revenue by product category at the time of sale and current category."""
    history = tables["product_history"]
    daily_sales = (
        tables["sold_items"]
        .filter(rules.VALID_ITEM)
        .groupBy("product_id", "purchase_date")
        .agg(F.count("*").alias("items"), F.sum("price").alias("revenue"))
    )
    category = "product_category_name_english"
    category_history = history.selectExpr(
        "product_id", *_VALIDITY_COLUMNS, f"{category} AS category_at_sale"
    )
    current_categories = history.filter("is_current").selectExpr(
        "product_id", f"{category} AS category_now"
    )
    return (
        as_of(daily_sales, "product_id", "purchase_date", category_history)
        .join(current_categories, "product_id", "left")
        .groupBy(
            F.year("purchase_date").alias("year"), "category_at_sale", "category_now"
        )
        .agg(
            F.sum("items").alias("order_item_count"),
            F.count_distinct("product_id").alias("product_count"),
            total("revenue").alias("total_revenue"),
        )
    )
