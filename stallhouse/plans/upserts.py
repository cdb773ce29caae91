"""Upsert batches of new and re-sent rows into warehouse tables by natural key."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse.model import rules, staging
from stallhouse.model.catalog import Model
from stallhouse.operators.joins import anti_join
from stallhouse.operators.keys import get_latest_rows
from stallhouse.plans.star_load import set_load_date
from stallhouse.session import run_in_parallel
from stallhouse.sources import landing
from stallhouse.sources.schemas import RAW_TABLES
from stallhouse.storage.audit import logged_run
from stallhouse.storage.warehouse import Commit, Snapshot, Warehouse

CURRENT_ORDERS_TABLE = "stg_current_orders"
UNMERGED_RECORDS_TABLE = "quarantine_unmerged_records"

RAW_KEYS = {
    name.replace("stg_", "raw_"): key for name, key in rules.NATURAL_KEYS.items()
}
RAW_KEYS["raw_category_translation"] = ("product_category_name",)

# Deduplication order: for each key, keep the record that sorts highest by these columns.
_RECENCY_COLUMNS = ("batch_date", "record_id")


def _get_newer_rows(
    incoming_df: DataFrame, snapshot: Snapshot, table: str, key_cols: Sequence[str]
) -> DataFrame:
    """Return the latest incoming row per key, unless the existing row is at least as recent."""
    latest_df = get_latest_rows(incoming_df, key_cols, _RECENCY_COLUMNS)
    existing_df = snapshot.with_replaced_rows(table)
    if "record_id" not in existing_df.columns:
        return latest_df
    recency = F.struct(*_RECENCY_COLUMNS)
    # Any batch supersedes rows from an extract; the filter lets the scan skip their files.
    watermarks_df = (
        existing_df.filter("record_id IS NOT NULL")
        .groupBy(*key_cols)
        .agg(F.max(recency).alias("_stored"))
    )
    joined_df = latest_df.join(watermarks_df, list(key_cols), "left")
    return joined_df.filter(F.isnull("_stored") | (recency > F.col("_stored"))).drop(
        "_stored"
    )


def _quarantine_records(
    commit: Commit, checked: DataFrame, tables: Sequence[str]
) -> None:
    """Quarantine rejected records and those with a null key column, once per `record_id`.

    A merge into all raw tables also quarantines records that target unknown tables.
    """
    if RAW_TABLES.keys() - set(tables):
        checked = checked.filter(F.col("target_table").isin(*tables))
    checked = landing.reject_null_keys(
        checked, {t: RAW_KEYS[t] for t in tables if t in RAW_KEYS}
    )
    commit.upsert(
        UNMERGED_RECORDS_TABLE, landing.get_rejected_records(checked), ["record_id"]
    )


def _upsert_table(commit: Commit, checked: DataFrame, table: str) -> DataFrame:
    incoming_df = landing.parse_accepted_records(checked, table)
    previous_state = commit.tables[table]
    if table in RAW_KEYS:
        key_cols = RAW_KEYS[table]
        applied_df = commit.upsert(
            table, _get_newer_rows(incoming_df, commit, table, key_cols), key_cols
        )
    else:
        if "record_id" in previous_state.columns:
            incoming_df = anti_join(incoming_df, commit[table], "record_id")
        applied_df = commit.append(table, incoming_df)
    if applied_df.isEmpty():
        # Keep the previous table version so downstream tables are not considered stale.
        commit.tables[table] = previous_state
    return applied_df


def merge_raw(
    commit: Commit, records: DataFrame, tables: Sequence[str]
) -> dict[str, DataFrame]:
    """Merge landing records into the named raw tables and return the applied rows per table.

    The latest record for a key replaces all existing rows with that key. Geolocation records have
    no natural key and are appended once per `record_id`.
    """
    checked = landing.validate(records)
    upsert_tasks = [partial(_upsert_table, commit, checked, table) for table in tables]
    *applied_dfs, _ = run_in_parallel(
        commit.spark,
        [*upsert_tasks, partial(_quarantine_records, commit, checked, tables)],
    )
    return dict(zip(tables, applied_dfs))


def merge_load(
    commit: Commit, records: DataFrame, tables: Sequence[str]
) -> dict[str, DataFrame]:
    """Run `merge_raw` and, if any table changed, set the load date to the latest batch date."""
    changes = merge_raw(commit, records, tables)
    if commit.versions(tables) != commit.base.versions(tables):
        set_load_date(commit, landing.delivery_dates(records)[-1])
    return changes


def upsert_raw(warehouse: Warehouse, records: DataFrame) -> None:
    """Upsert landing records into all raw tables for the next build to read.

    A plain append would make a re-sent order conflict with its earlier row.
    """
    with logged_run(warehouse, "upsert_raw"), warehouse.commit() as commit:
        merge_load(commit, records, list(RAW_TABLES))


def start_orders(commit: Commit) -> None:
    """Initialize the upsert target table from the accepted orders if it does not exist."""
    if CURRENT_ORDERS_TABLE not in commit:
        initial_orders_df = Model(commit)["accepted_orders"].withColumns(
            {"batch_date": F.expr("DATE(NULL)"), "record_id": F.expr("BIGINT(NULL)")}
        )
        commit.replace(CURRENT_ORDERS_TABLE, initial_orders_df)


def merge_orders(commit: Commit, records: DataFrame) -> DataFrame:
    """Clean and upsert the order records in `records` and return the applied rows."""
    checked = landing.validate(records)
    incoming_df = landing.parse_accepted_records(checked, "raw_orders").drop(
        "source_file", "record_no"
    )
    updates_df = staging.clean_orders(
        _get_newer_rows(incoming_df, commit, CURRENT_ORDERS_TABLE, ["order_id"])
    )
    applied_df, _ = run_in_parallel(
        commit.spark,
        [
            partial(commit.upsert, CURRENT_ORDERS_TABLE, updates_df, ["order_id"]),
            partial(_quarantine_records, commit, checked, ["raw_orders"]),
        ],
    )
    return applied_df


def upsert_orders(warehouse: Warehouse, records: DataFrame) -> None:
    """Upsert orders one batch at a time. Idempotent and safe for out-of-order batches."""
    with warehouse.commit() as commit:
        setup_tasks = [
            partial(start_orders, commit),
            partial(landing.delivery_dates, records),
        ]
        _, batch_dates = run_in_parallel(warehouse.spark, setup_tasks)
    for batch_date in batch_dates:
        with logged_run(
            warehouse, "upsert_orders", batch_date
        ), warehouse.commit() as commit:
            merge_orders(commit, landing.filter_by_batch_date(records, batch_date))
