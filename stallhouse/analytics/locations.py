"""Zip prefix geolocation over a warehouse or Parquet source tables."""

from pyspark.sql import DataFrame, SparkSession

from stallhouse.model.catalog import open_model
from stallhouse.operators.geometric_median import compute_geometric_medians


def zip_median_location(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each zip prefix's geometric median, which is more robust to outliers than the mean.

    Points are deduplicated, and latitude and longitude are treated as planar coordinates.
    """
    points = open_model(spark, folder)["raw_geolocation"].selectExpr(
        "geolocation_zip_code_prefix AS key",
        "geolocation_lat AS x",
        "geolocation_lng AS y",
    )
    return compute_geometric_medians(points.dropna().distinct()).selectExpr(
        "key AS geolocation_zip_code_prefix",
        "point_count",
        "median_x AS median_latitude",
        "median_y AS median_longitude",
        "total_distance",
    )
