"""Delivery times, routes and their effect on reviews, over a warehouse or Parquet source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallhouse.functions.geography import distance_km
from stallhouse.functions.numbers import unrounded_mean
from stallhouse.model import star
from stallhouse.model.catalog import open_model
from stallhouse.operators.joins import lookup_join

_PERCENTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
# The relative rank error within each group is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def with_zip_centroid(rows: DataFrame, locations: DataFrame, role: str) -> DataFrame:
    """Add `<role>_point`, the centroid of the customer's or seller's zip prefix."""
    join_key = f"{role}_zip_code_prefix"
    centroids = locations.selectExpr(
        f"geolocation_zip_code_prefix AS {join_key}",
        f"struct(avg_latitude AS latitude, avg_longitude AS longitude) AS {role}_point",
    )
    return lookup_join(rows, centroids, join_key)


def shipping_lanes(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate distance, freight, delivery time and late items by seller and customer state."""
    tables = open_model(spark, folder)
    items = star.sales(tables, "customer", "seller")
    items = items.filter("customer_key IS NOT NULL AND seller_key IS NOT NULL")
    for role in ("seller", "customer"):
        items = with_zip_centroid(items, tables["stg_geolocation"], role)
    return (
        items.withColumn("distance", distance_km("seller_point", "customer_point"))
        .groupBy("seller_state", "customer_state")
        .agg(
            F.count("*").alias("item_count"),
            F.count("distance").alias("located_item_count"),
            F.count_if("is_late_delivery").alias("late_item_count"),
            F.sum("freight_value").alias("total_freight_value"),
            F.avg("distance").alias("avg_distance_km"),
            unrounded_mean("delivery_days").alias("avg_delivery_days"),
        )
    )


def delay_score_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a least-squares regression of each order's mean review score on delay, per customer region."""
    tables = open_model(spark, folder)
    scores = (
        star.reviews(tables)
        .filter("review_score IS NOT NULL")
        .groupBy("order_id")
        .agg(F.avg("review_score").alias("score"))
    )
    # Compare min and max, since floating-point error can give a constant a tiny positive variance.
    delay_varies = "min(delay) < max(delay)"
    score_varies = "min(score) < max(score)"
    slope = (
        f"if({delay_varies}, try_divide(covar_pop(delay, score), var_pop(delay)), NULL)"
    )
    correlation = (
        "try_divide(covar_pop(delay, score), sqrt(var_pop(delay) * var_pop(score)))"
    )
    return (
        star.orders(tables, "customer")
        .filter("delay_days IS NOT NULL")
        .withColumn("delay", F.expr("DOUBLE(delay_days)"))
        .join(scores, "order_id")
        .groupBy("customer_region")
        .agg(
            F.count("*").alias("order_count"),
            F.expr("avg(score) FILTER (WHERE is_late_delivery) AS avg_score_late"),
            F.expr(
                "avg(score) FILTER (WHERE NOT is_late_delivery) AS avg_score_on_time"
            ),
            F.expr(f"{slope} AS slope"),
            F.expr(f"avg(score) - {slope} * avg(delay) AS intercept"),
            F.expr(
                f"if({delay_varies} AND {score_varies}, {correlation}, NULL) AS correlation"
            ),
        )
    )


def approx_delivery_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail delivery times per customer state using bounded-size sketches."""
    estimates = F.percentile_approx(
        "delivery_days", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        star.orders(open_model(spark, folder), "customer")
        .filter("delivery_days IS NOT NULL")
        .groupBy("customer_state")
        .agg(F.count("*").alias("order_count"), estimates.alias("estimates"))
        .selectExpr(
            "customer_state",
            "order_count",
            *(
                f"estimates[{index}] AS {name}"
                for index, name in enumerate(_PERCENTILES)
            ),
        )
    )
