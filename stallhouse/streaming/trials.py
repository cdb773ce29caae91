"""Trial runs of the streaming jobs over a folder of Parquet source tables.

Each run streams all available files in the folder into a scratch warehouse and returns the stored
result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallhouse.operators.joins import union_all
from stallhouse.plans.deliveries import QUARANTINE_TABLE
from stallhouse.plans.history import PRODUCT_FEED
from stallhouse.plans.raw_load import create_scratch_warehouse
from stallhouse.plans.trials import PRODUCT_VERSION_COLUMNS, build_scratch_warehouse
from stallhouse.sources.parquet import SourceFolder
from stallhouse.sources.schemas import RAW_TABLES, Tables
from stallhouse.streaming import jobs


def summarize_ingested_rows(tables: Tables) -> DataFrame:
    """Count loaded rows, null fields and quarantined rows per batch date and target table."""
    loaded_dfs = [
        tables[name].selectExpr(
            "batch_date",
            f"'{name}' AS target_table",
            " + ".join(f"INT({column} IS NULL)" for column in columns) + " AS nulls",
        )
        for name, columns in RAW_TABLES.items()
    ]
    return (
        union_all([*loaded_dfs, tables[QUARANTINE_TABLE]])
        .groupBy("batch_date", "target_table")
        .agg(
            F.count("nulls").alias("rows_loaded"),
            F.count("reject_reason").alias("rows_rejected"),
            F.zeroifnull(F.sum("nulls")).alias("null_fields"),
        )
    )


def stream_landing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream landing records and return ingestion counts per batch date and target table."""
    warehouse = create_scratch_warehouse(spark)
    records = SourceFolder(spark, folder).stream("landing_records")
    jobs.ingest_records(warehouse, records).awaitTermination()
    return summarize_ingested_rows(warehouse.snapshot())


def stream_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stream order items and return revenue per purchase date and category."""
    warehouse = create_scratch_warehouse(spark, folder)
    items = SourceFolder(spark, folder).stream("raw_order_items")
    jobs.track_daily_sales(warehouse, items).awaitTermination()
    return warehouse.table(jobs.DAILY_SALES_TABLE)


def stream_delivery_status(spark: SparkSession, folder: str) -> DataFrame:
    """Stream order records and return late, on-time and undelivered counts per purchase date."""
    warehouse = create_scratch_warehouse(spark, folder)
    records = SourceFolder(spark, folder).stream("landing_records")
    jobs.track_delivery_status(warehouse, records).awaitTermination()
    return warehouse.table(jobs.DELIVERY_STATUS_TABLE)


def stream_late_negative_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Stream orders and reviews and return distinct alerts for negatively reviewed late orders."""
    warehouse = create_scratch_warehouse(spark, folder)
    sources = SourceFolder(spark, folder)
    orders = sources.stream("raw_orders")
    reviews = sources.stream("raw_reviews")
    jobs.raise_alerts(warehouse, orders, reviews).awaitTermination()
    return warehouse.table(jobs.ALERTS_TABLE)


def stream_product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stream updates into the product dimension and return its full version history."""
    warehouse = build_scratch_warehouse(spark, folder, PRODUCT_FEED.dimension)
    updates = SourceFolder(spark, folder).stream(PRODUCT_FEED.name)
    jobs.track_products(warehouse, updates).awaitTermination()
    return warehouse.table(PRODUCT_FEED.dimension).select(*PRODUCT_VERSION_COLUMNS)
