"""Queries that parse landing records into typed rows."""

from pyspark.sql import DataFrame, SparkSession

from stallhouse.sources import landing
from stallhouse.sources.parquet import SourceFolder
from stallhouse.sources.schemas import RAW_TABLES


def csv_read_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return accepted review records, preserving embedded quotes, commas and line breaks."""
    validated_df = landing.validate(SourceFolder(spark, folder)["landing_records"])
    reviews_df = landing.parse_accepted_records(validated_df, "raw_reviews")
    return reviews_df.select("record_id", *RAW_TABLES["raw_reviews"])
