"""Run the quality jobs that write data in a scratch warehouse built from Parquet source tables."""

from pyspark.sql import DataFrame, SparkSession

from stallhouse.plans.raw_load import create_scratch_warehouse
from stallhouse.plans.trials import build_incremental_load_snapshots
from stallhouse.quality import checks, gate
from stallhouse.quality.restatements import find_restatements


def dq_constraint_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star schema only if no staged row violates a constraint; return the report."""
    return gate.publish_if_valid(create_scratch_warehouse(spark, folder))


def dq_results_log(spark: SparkSession, folder: str) -> DataFrame:
    """Run and log the checks for all layers, and return the persisted results."""
    return checks.log_results(create_scratch_warehouse(spark, folder)).drop(
        "run_id", "checked_at"
    )


def mart_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse, apply the incremental loads, and return the restated mart rows."""
    return find_restatements(*build_incremental_load_snapshots(spark, folder))
