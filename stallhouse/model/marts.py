"""The monthly marts for sales, delivery and customer satisfaction.

Missing dates, customers and products are null and form their own groups, so every mart reconciles
with its fact table. Means are rounded to 2 decimal places and rates to 4.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallhouse.functions.dates import month_name
from stallhouse.functions.numbers import (
    MONEY_TOTAL_TYPE,
    divide_rounded,
    rounded_mean,
    total,
)
from stallhouse.model import rules, star
from stallhouse.operators.grouping import Distinct, Measures, aggregate_groups
from stallhouse.operators.joins import lookup_join
from stallhouse.sources.schemas import Tables

SALES_ROLES = ("product", "customer", "seller_key")


def _aggregate_by_month_and_state(
    df: DataFrame,
    date_column: str,
    group_column: str,
    measures: Measures,
    row_key: str | None = None,
) -> DataFrame:
    group_keys = ["customer_state", "customer_region", group_column]
    df_with_month = df.withColumn("first_day", F.trunc(date_column, "month"))
    aggregated_df = aggregate_groups(
        df_with_month, ["first_day", *group_keys], measures, row_key
    )
    return aggregated_df.select(
        F.year("first_day").alias("year"),
        F.month("first_day").alias("month"),
        month_name("first_day").alias("month_name"),
        *aggregated_df.columns[1:],
    )


def _sales_measures(distinct: Distinct) -> dict[str, Column]:
    return {
        "order_count": F.expr(distinct("order_id")),
        "order_item_count": F.count("*"),
        "customer_count": F.expr(distinct("customer_key")),
        "product_count": F.expr(distinct("product_key")),
        "seller_count": F.expr(distinct("seller_key")),
        "total_revenue": F.sum("price"),
        "total_freight_value": F.sum("freight_value"),
        "total_order_item_value": F.expr("sum(price) + sum(freight_value)").cast(
            MONEY_TOTAL_TYPE
        ),
        "avg_item_price": divide_rounded("sum(price)", "count(*)", 2),
        "avg_freight_value": divide_rounded("sum(freight_value)", "count(*)", 2),
        "average_order_value": divide_rounded("sum(price)", distinct("order_id"), 2),
        "freight_to_revenue_ratio": divide_rounded(
            "sum(freight_value)", "sum(price)", 4
        ),
    }


def summarize_sales(sales: DataFrame) -> DataFrame:
    """Aggregate any set of valid items with the `SALES_ROLES` columns to the sales mart's grain."""
    category = "product_category_name_english"
    return _aggregate_by_month_and_state(
        sales, "purchase_date", category, _sales_measures, "order_item_sk"
    )


def sales_performance(tables: Tables) -> DataFrame:
    """Aggregate valid sales by purchase month, customer state and product category."""
    return summarize_sales(star.sales(star.with_packed_ids(tables), *SALES_ROLES))


def delivery_performance(tables: Tables) -> DataFrame:
    """Aggregate orders by purchase month, customer state and delivery outcome.

    The outcome is a grouping key, so each row's rates are 0 or 1; dashboards divide summed counts.
    """
    late_count, on_time_count, undelivered_count = (
        f"count_if(delivery_performance_status = '{outcome}')"
        for outcome in ("delivered_late", "delivered_on_time", "not_delivered")
    )
    measures = {
        "order_count": F.count("*"),
        "late_order_count": F.expr(late_count),
        "on_time_order_count": F.expr(on_time_count),
        "not_delivered_order_count": F.expr(undelivered_count),
        "avg_delivery_days": rounded_mean("delivery_days"),
        "avg_delay_days": rounded_mean("delay_days"),
        "late_delivery_rate": divide_rounded(late_count, "count(*)", 4),
        "on_time_delivery_rate": divide_rounded(on_time_count, "count(*)", 4),
        "total_order_value": total("total_order_value"),
        "total_freight_value": total("total_freight_value"),
        "avg_items_per_order": rounded_mean("item_count"),
        "avg_sellers_per_order": rounded_mean("seller_count"),
    }
    deliveries = star.deliveries(tables, "customer")
    outcome_column = "delivery_performance_status"
    return _aggregate_by_month_and_state(
        deliveries, "purchase_date", outcome_column, lambda _: measures
    )


def customer_satisfaction(tables: Tables) -> DataFrame:
    """Aggregate review scores and delivery metrics by review month, customer state and sentiment.

    Rates divide review rows by distinct reviews or orders, so duplicates can push them above 1.
    """
    positive_count, neutral_count, negative_count = (
        f"count_if({rules.SENTIMENTS[label]})"
        for label in ("Positive", "Neutral", "Negative")
    )
    review_count = "count(DISTINCT review_id)"
    order_count = "count(DISTINCT order_id)"
    late_count = "count_if(is_late_delivery)"
    measures = {
        "review_count": F.expr(review_count),
        "reviewed_order_count": F.expr(order_count),
        "avg_review_score": rounded_mean("review_score"),
        "positive_review_count": F.expr(positive_count),
        "neutral_review_count": F.expr(neutral_count),
        "negative_review_count": F.expr(negative_count),
        "positive_review_rate": divide_rounded(positive_count, review_count, 4),
        "negative_review_rate": divide_rounded(negative_count, review_count, 4),
        "review_with_comment_count": F.count_if("has_review_comment"),
        "avg_review_response_days": rounded_mean("review_response_days"),
        "avg_delivery_days": rounded_mean("delivery_days"),
        "avg_delay_days": rounded_mean("delay_days"),
        "late_delivery_rate_for_reviewed_orders": divide_rounded(
            late_count, order_count, 4
        ),
    }
    tables = star.with_packed_ids(tables)
    reviews = lookup_join(
        star.reviews(tables), star.orders(tables, "customer"), "order_id"
    )
    return _aggregate_by_month_and_state(
        reviews, "review_date", "review_sentiment", lambda _: measures
    )
