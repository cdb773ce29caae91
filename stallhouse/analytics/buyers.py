"""Buyer value analysis over a warehouse or Parquet source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallhouse.functions.numbers import total
from stallhouse.model import star
from stallhouse.model.catalog import open_model
from stallhouse.operators.joins import lookup_join
from stallhouse.operators.ranking import total_above
from stallhouse.session import materialize

SCORE_BUCKETS = 5

# The metric behind each score, negated where needed so that a higher value is always worse.
_RFM_SORT_EXPRESSIONS = {
    "recency_score": "recency_days",
    "frequency_score": "-order_count",
    "value_score": "-total_revenue",
}


def mart_buyer_value(spark: SparkSession, folder: str) -> DataFrame:
    """Score each unique buyer from 1 to 5 on recency, frequency and monetary value (RFM).

    Scores are quintiles based on the fraction of buyers ranked strictly worse, so ties score equally.
    Recency is measured in days to the latest purchase in the dataset, so reruns are deterministic.
    """
    buyers = materialize(
        star.sales(open_model(spark, folder), "customer")
        .dropna(subset=["customer_unique_id", "purchase_date"])
        .groupBy("customer_unique_id")
        .agg(
            F.max("purchase_date").alias("last_purchase_date"),
            F.count_distinct("order_id").alias("order_count"),
            total("price").alias("total_revenue"),
        )
    )
    last_purchase_day = F.unix_date("last_purchase_date")
    buyer_count, reference_day = buyers.agg(
        F.count("*"), F.zeroifnull(F.max(last_purchase_day))
    ).first()
    recency = (reference_day - last_purchase_day).alias("recency_days")
    scored = buyers = buyers.select(*buyers.columns[:2], recency, *buyers.columns[2:])
    for score_name, sort_expr in _RFM_SORT_EXPRESSIONS.items():
        ranks = total_above(
            buyers.selectExpr(f"{sort_expr} AS shortfall"), "shortfall", F.lit(1)
        )
        score_expr = (
            f"INT(1 + {SCORE_BUCKETS} * total_above DIV {buyer_count}) AS {score_name}"
        )
        keyed = scored.withColumn("shortfall", F.expr(sort_expr))
        scored = lookup_join(
            keyed, ranks.selectExpr("shortfall", score_expr), "shortfall"
        ).drop("shortfall")
    return scored
