"""The seller scorecard: sales, delivery and review metrics, a rank and a segment per seller."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallhouse.functions.numbers import MONEY_TOTAL_TYPE, divide_rounded
from stallhouse.functions.text import first_match
from stallhouse.model import rules, star
from stallhouse.operators.grouping import (
    Distinct,
    aggregate_groups,
    split_skewed_groups,
)
from stallhouse.operators.joins import lookup_join
from stallhouse.operators.ranking import total_above
from stallhouse.operators.reach import count_distinct_reachable, find_heavy_links
from stallhouse.session import materialize
from stallhouse.sources.schemas import Tables

_SELLER_COLUMNS = (
    "seller_sk",
    "seller_id",
    "seller_city",
    "seller_state",
    "seller_region",
    "seller_performance_segment",
)


def _sales_totals(distinct: Distinct) -> dict[str, Column]:
    return {
        "order_item_count": F.count("*"),
        "product_count": F.expr(distinct("product_key")),
        "customer_count": F.expr(distinct("customer_key")),
        "total_revenue": F.sum("price"),
        "total_freight_value": F.sum("freight_value"),
    }


def _join_order_reviews(
    items: DataFrame, reviews: DataFrame, crowded: bool = True
) -> DataFrame:
    """Return one row per seller and order, with the order's review totals.

    Reviews are pre-aggregated by order to avoid a many-to-many join with the order's sellers.
    """
    orders = items.groupBy(
        "seller", "order_id", "delivery_days", "delay_days", "is_late_delivery"
    ).agg(F.bool_or(F.expr(rules.VALID_ITEM)).alias("has_sale"))
    review_totals = reviews.groupBy("order_id").agg(
        F.count("*").alias("review_rows"),
        F.count("review_score").alias("scored_rows"),
        F.count_if(F.expr(rules.SENTIMENTS["Negative"])).alias("negative_rows"),
        F.sum("review_score").alias("score_sum"),
    )
    if crowded:
        return lookup_join(orders, review_totals, "order_id")
    return orders.join(review_totals, "order_id", "left")


def _order_totals(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate orders by seller, weighting each order by its review row count (at least 1)."""
    if "order_item_sk" in items.columns:
        skewed, non_skewed = split_skewed_groups(
            items, ["order_id"], ["order_item_sk"], reviews
        )
        orders = _join_order_reviews(*skewed).unionByName(
            _join_order_reviews(*non_skewed, crowded=False)
        )
    else:
        orders = _join_order_reviews(items, reviews)
    return (
        orders.withColumn("weight", F.coalesce("review_rows", F.lit(1)))
        .groupBy("seller")
        .agg(
            F.nullifzero(F.count_if("has_sale")).alias("order_count"),
            F.count("is_late_delivery").alias("known_orders"),
            F.expr("sum(if(is_late_delivery, weight, 0)) AS late_rows"),
            F.expr("sum(delivery_days * weight) AS delivery_sum"),
            F.expr("sum(nvl2(delivery_days, weight, 0)) AS delivery_rows"),
            F.expr("sum(delay_days * weight) AS delay_sum"),
            F.expr("sum(nvl2(delay_days, weight, 0)) AS delay_rows"),
            *(
                F.sum(name).alias(name)
                for name in ("scored_rows", "negative_rows", "score_sum")
            ),
        )
    )


def _count_distinct_reviews(
    tables: Tables, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return each seller's `count` of distinct reviews; one review may cover several orders."""
    # Order sizes only need to be approximate, so use the table that is cheapest to scan.
    all_items = tables[
        "fact_order_item" if "fact_order_item" in tables else "stg_order_items"
    ]
    heavy_orders = find_heavy_links(all_items, reviews, "order_id")
    if "fact_order_item" not in tables:
        # No order attributes are needed, so skip the join to orders.
        items = tables["accepted_items"].withColumnRenamed("seller_id", "seller")
    seller_orders = items.select("seller", "order_id")
    review_orders = reviews.select("review_id", "order_id")
    return count_distinct_reachable(seller_orders, review_orders, heavy_orders)


def _derive_metrics(totals: DataFrame) -> DataFrame:
    review_count = "coalesce(count, 0)"
    return totals.select(
        "seller",
        "order_count",
        "order_item_count",
        "product_count",
        "customer_count",
        "total_revenue",
        "total_freight_value",
        F.expr("total_revenue + total_freight_value")
        .cast(MONEY_TOTAL_TYPE)
        .alias("total_item_value"),
        divide_rounded("total_revenue", "order_item_count", 2).alias("avg_item_price"),
        divide_rounded("total_freight_value", "order_item_count", 2).alias(
            "avg_freight_value"
        ),
        divide_rounded("delivery_sum", "delivery_rows", 2).alias("avg_delivery_days"),
        divide_rounded("delay_sum", "delay_rows", 2).alias("avg_delay_days"),
        divide_rounded("late_rows", "known_orders", 4).alias("late_delivery_rate"),
        divide_rounded("score_sum", "scored_rows", 2).alias("avg_review_score"),
        divide_rounded("negative_rows", review_count, 4).alias("negative_review_rate"),
        F.expr(review_count).alias("review_count"),
    )


def _join_current_sellers(tables: Tables, metrics: DataFrame) -> DataFrame:
    """Return each current seller's attributes, left joined to its metrics."""
    versions = tables["dim_seller"]
    foreign_key = star.seller_foreign_key(tables)
    metric_columns = [name for name in metrics.columns if name != "seller"]
    metrics = metrics.withColumnRenamed("seller", foreign_key)
    if foreign_key != "seller_id":
        # Items still reference a seller version after a location change has closed it.
        metrics = metrics.join(versions, foreign_key).select(
            "seller_id", *metric_columns
        )
    sellers = versions.filter("is_current").join(metrics, "seller_id", "left")
    return sellers.select(*_SELLER_COLUMNS, *metric_columns)


def seller_figures(tables: Tables) -> DataFrame:
    """Compute the scorecard metrics, without the rank and segment."""
    tables = star.with_packed_ids(tables)
    seller_rename = {star.seller_foreign_key(tables): "seller"}
    items = star.order_items(tables).withColumnsRenamed(seller_rename)
    sales = star.sales(tables, "customer_key", "product_key").withColumnsRenamed(
        seller_rename
    )
    reviews = star.reviews(tables)
    totals = (
        _order_totals(items, reviews)
        .join(
            aggregate_groups(sales, ["seller"], _sales_totals, "order_item_sk"),
            "seller",
            "left",
        )
        .join(_count_distinct_reviews(tables, items, reviews), "seller", "left")
    )
    return _join_current_sellers(tables, _derive_metrics(totals))


def seller_scorecard(tables: Tables) -> DataFrame:
    """Return one row per current seller. Metrics with no underlying items are null, not 0.

    Sellers are ranked by descending revenue, with gaps after ties; those without revenue share
    rank 1. Ranking reads the metrics several times, so they are eagerly written to a scratch table.
    """
    metrics = materialize(seller_figures(tables))
    rank_offsets = total_above(metrics, "total_revenue", F.lit(1))
    return lookup_join(metrics, rank_offsets, "total_revenue").select(
        *metrics.columns,
        (F.zeroifnull("total_above") + 1).alias("revenue_rank"),
        first_match(rules.SCORECARD_SEGMENTS).alias("seller_scorecard_segment"),
    )
