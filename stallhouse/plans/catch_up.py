"""Load batches incrementally into an existing warehouse, preserving surrogate keys and history."""

from pyspark.sql import DataFrame

from stallhouse.operators.joins import semi_join, union_all
from stallhouse.plans import build
from stallhouse.plans.upserts import UNMERGED_RECORDS_TABLE, merge_load
from stallhouse.sources import landing
from stallhouse.sources.schemas import RAW_TABLES
from stallhouse.storage.audit import JobRun, logged_run
from stallhouse.storage.warehouse import Warehouse


def run_incremental_load(warehouse: Warehouse, records: DataFrame) -> JobRun:
    """Merge pending batches as one load, then rebuild outdated tables, including the marts.

    A product or seller whose tracked attributes change gets a new version effective from the latest
    batch date. Each layer commits atomically, so an interrupted load leaves the warehouse readable
    and can be resumed by rerunning it. Rerunning a completed load rebuilds nothing.
    """
    latest_batch_date = max(landing.delivery_dates(records), default=None)
    with logged_run(warehouse, "catch_up", latest_batch_date) as run:
        with warehouse.commit() as commit:
            merged_by_table = merge_load(commit, records, list(RAW_TABLES))
        run.rows_read = records.filter(landing.IS_DATA_RECORD).count()
        run.rows_loaded = union_all(
            df.select("record_id") for df in merged_by_table.values()
        ).count()
        run.rows_rejected = semi_join(
            records, commit[UNMERGED_RECORDS_TABLE], "record_id"
        ).count()
        build.rebuild_outdated(warehouse)
    return run


def reload_sellers(warehouse: Warehouse, records: DataFrame) -> None:
    """Merge one batch at a time, recomputing seller segments after each.

    New sales that move a seller to another segment create a version effective from the batch date.
    Only orders, items and sellers are merged; the next incremental load updates facts and marts.
    """
    upstream_tables = build.get_upstream_tables("dim_seller")
    raw_tables = [name for name in upstream_tables if name in RAW_TABLES]
    for batch_date in landing.delivery_dates(records):
        with logged_run(
            warehouse, "reload_sellers", batch_date
        ), warehouse.commit() as commit:
            merge_load(
                commit, landing.filter_by_batch_date(records, batch_date), raw_tables
            )
            target_tables = {
                "dim_seller",
                *(name for name in upstream_tables if name in commit),
            }
            for step in (build.STAGING_LAYER, build.WAREHOUSE_CORE):
                step.run(commit, only=target_tables.intersection(step.outdated(commit)))
