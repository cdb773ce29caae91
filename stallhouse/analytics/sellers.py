"""Seller revenue concentration and segment transitions over a warehouse or source tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallhouse.functions.numbers import divide_as_double, rounded_mean
from stallhouse.functions.text import first_match
from stallhouse.model import rules, star
from stallhouse.model.catalog import open_model
from stallhouse.operators.joins import lookup_join
from stallhouse.operators.ranking import total_above
from stallhouse.session import materialize

# `total_above` sums the revenue of all higher-revenue sellers; `grand_total` sums all sellers.
_REVENUE_CLASSES = {
    "A": "total_above < 0.80 * grand_total",
    "B": "total_above < 0.95 * grand_total",
    "C": rules.OTHERWISE,
}


def seller_revenue_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign sellers to ABC classes: the top 80% of cumulative revenue, the next 15%, and the rest.

    More sellers pass the scorecard's fixed thresholds as the marketplace grows, whereas these
    classes show revenue concentration at any scale. Sellers with equal revenue share a class.
    """
    sales = star.sales(open_model(spark, folder), "seller").filter(
        "seller_key IS NOT NULL"
    )
    sellers = materialize(
        sales.groupBy("seller_id").agg(F.sum("price").alias("total_revenue"))
    )
    revenue_above = total_above(sellers, "total_revenue", F.col("total_revenue"))
    return (
        lookup_join(sellers, revenue_above, "total_revenue")
        .withColumn("grand_total", sellers.agg(F.sum("total_revenue")).scalar())
        .select(
            "seller_id",
            "total_revenue",
            divide_as_double("total_revenue", "grand_total").alias("revenue_share"),
            divide_as_double("total_above", "grand_total").alias(
                "share_of_larger_sellers"
            ),
            first_match(_REVENUE_CLASSES).alias("revenue_class"),
        )
    )


def seller_segment_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Count seller performance segment transitions by date, with average days in the prior segment."""
    seller_window = Window.partitionBy("seller_id").orderBy("valid_from")
    transitions = open_model(spark, folder)["seller_segment_history"].select(
        F.col("valid_to").alias("graded_on"),
        F.col("seller_performance_segment").alias("from_segment"),
        F.lead("seller_performance_segment").over(seller_window).alias("to_segment"),
        F.datediff("valid_to", "valid_from").alias("days"),
    )
    return (
        transitions.filter("to_segment IS NOT NULL")
        .groupBy("graded_on", "from_segment", "to_segment")
        .agg(
            F.count("*").alias("seller_count"),
            rounded_mean("days").alias("avg_days_in_segment"),
        )
    )
