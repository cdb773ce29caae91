"""Standard reports. Each takes a folder containing a warehouse or Parquet source tables.

Mart-based reports re-aggregate the mart's pre-aggregated values. An order is therefore counted
once per category in which it has items, and averages of averages are unweighted.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallhouse.functions.numbers import rounded_mean, total
from stallhouse.model import star
from stallhouse.model.catalog import open_model
from stallhouse.operators.ranking import top_n

PREVIEW_ROWS = 20


def _limit_if_preview(rows: DataFrame, fact: str, preview: bool) -> DataFrame:
    return (
        rows.orderBy(*star.FACTS[fact].grain).limit(PREVIEW_ROWS) if preview else rows
    )


def order_item_detail(
    spark: SparkSession, folder: str, preview: bool = False
) -> DataFrame:
    """Return order items with their date, customer, product, seller and status attributes.

    If `preview` is set, return only the first `PREVIEW_ROWS` rows.
    """
    items_df = star.order_items(
        open_model(spark, folder), "customer", "product", "graded_seller", "status"
    )
    detail_df = items_df.select(
        "order_id",
        "order_item_id",
        "purchase_date",
        "customer_state",
        "customer_region",
        "product_category_name_english",
        "seller_state",
        "seller_performance_segment",
        "order_status",
        "price",
        "freight_value",
        "item_total_value",
        "delivery_performance_status",
    )
    return _limit_if_preview(detail_df, "fact_order_item", preview)


def payment_detail(
    spark: SparkSession, folder: str, preview: bool = False
) -> DataFrame:
    """Return payments with their date, customer and payment type attributes.

    If `preview` is set, return only the first `PREVIEW_ROWS` rows.
    """
    detail_df = star.payments(
        open_model(spark, folder), "customer", "payment_type"
    ).select(
        "order_id",
        "payment_sequential",
        "purchase_date",
        "customer_state",
        "customer_region",
        "payment_type",
        "installment_band",
        "payment_installments",
        "payment_value",
    )
    return _limit_if_preview(detail_df, "fact_payment", preview)


def _count_by_group_desc(
    rows: DataFrame, column: str, count: str, *extra_aggs: Column
) -> DataFrame:
    return (
        rows.groupBy(column)
        .agg(F.count("*").alias(count), *extra_aggs)
        .orderBy(F.desc(count))
    )


def delivery_status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count staged orders by delivery status, before quarantine."""
    orders_df = open_model(spark, folder)["stg_orders"]
    return _count_by_group_desc(orders_df, "delivery_performance_status", "order_count")


def review_sentiment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count staged review rows by sentiment, before quarantine."""
    reviews_df = open_model(spark, folder)["stg_reviews"]
    return _count_by_group_desc(reviews_df, "review_sentiment", "review_count")


def payment_type_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count staged payment rows and sum their value by payment type, before quarantine."""
    payments_df = open_model(spark, folder)["stg_payments"]
    total_value = total("payment_value").alias("total_payment_value")
    return _count_by_group_desc(
        payments_df, "payment_type", "payment_count", total_value
    )


def review_score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count review rows by score and sentiment, sorted by ascending score."""
    grouped = star.reviews(open_model(spark, folder)).groupBy(
        "review_score", "review_sentiment"
    )
    return grouped.agg(F.count("*").alias("review_count")).orderBy(
        F.asc_nulls_last("review_score")
    )


def delivery_time_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return order count, average delivery time and average delay by delivery status."""
    return (
        star.orders(open_model(spark, folder))
        .groupBy("delivery_performance_status")
        .agg(
            F.count("*").alias("order_count"),
            rounded_mean("delivery_days").alias("avg_delivery_days"),
            rounded_mean("delay_days").alias("avg_delay_days"),
        )
        .orderBy(F.desc("order_count"))
    )


def _aggregate_sales_by(spark: SparkSession, folder: str, column: str) -> DataFrame:
    return (
        open_model(spark, folder)["mart_sales_performance"]
        .groupBy(column)
        .agg(
            F.sum("order_count").alias("order_count"),
            total("total_revenue").alias("total_revenue"),
            total("total_freight_value").alias("total_freight_value"),
        )
    )


def top_categories(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the top `count` product categories by revenue."""
    category_col = "product_category_name_english"
    return top_n(
        _aggregate_sales_by(spark, folder, category_col),
        count,
        "total_revenue",
        category_col,
    )


def sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return order count, revenue and freight by customer region, sorted by descending revenue."""
    return _aggregate_sales_by(spark, folder, "customer_region").orderBy(
        F.desc("total_revenue")
    )


def delivery_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the delivery mart's order count, average days and late rate by delivery status."""
    return (
        open_model(spark, folder)["mart_delivery_performance"]
        .groupBy("delivery_performance_status")
        .agg(
            F.sum("order_count").alias("order_count"),
            rounded_mean("avg_delivery_days").alias("avg_delivery_days"),
            rounded_mean("avg_delay_days").alias("avg_delay_days"),
            rounded_mean("late_delivery_rate", 4).alias("avg_late_delivery_rate"),
        )
        .orderBy(F.desc("order_count"))
    )


def satisfaction_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the satisfaction mart's review count, average score and rates by review sentiment."""
    late_rate = rounded_mean("late_delivery_rate_for_reviewed_orders", 4)
    return (
        open_model(spark, folder)["mart_customer_satisfaction"]
        .groupBy("review_sentiment")
        .agg(
            F.sum("review_count").alias("review_count"),
            rounded_mean("avg_review_score").alias("avg_review_score"),
            rounded_mean("negative_review_rate", 4).alias("avg_negative_review_rate"),
            late_rate.alias("avg_late_delivery_rate"),
        )
        .orderBy(F.desc("review_count"))
    )


def top_sellers(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the top `count` sellers by revenue, with segments, review score and late rate."""
    sellers_df = open_model(spark, folder)["mart_seller_scorecard"].select(
        "seller_id",
        "seller_state",
        "seller_region",
        "seller_performance_segment",
        "seller_scorecard_segment",
        "order_count",
        "total_revenue",
        "avg_review_score",
        "late_delivery_rate",
        "revenue_rank",
    )
    return top_n(sellers_df, count, "total_revenue", "seller_id")


def sellers_needing_attention(
    spark: SparkSession, folder: str, count: int = 20
) -> DataFrame:
    """Return the highest-revenue sellers flagged for late deliveries or poor reviews."""
    sellers_df = open_model(spark, folder)["mart_seller_scorecard"].select(
        "seller_id",
        "seller_state",
        "seller_region",
        "seller_scorecard_segment",
        "order_count",
        "total_revenue",
        "avg_review_score",
        "late_delivery_rate",
        "negative_review_rate",
    )
    flagged_df = sellers_df.filter("seller_scorecard_segment = 'Needs Attention'")
    return top_n(flagged_df, count, "total_revenue", "seller_id")
