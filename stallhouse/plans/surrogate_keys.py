"""Assign surrogate keys that stay stable across loads and are never reused."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse.operators.joins import semi_join, anti_join
from stallhouse.operators.keys import with_surrogate_key
from stallhouse.session import materialize
from stallhouse.sources import landing
from stallhouse.storage.audit import logged_run
from stallhouse.storage.warehouse import Commit, Warehouse

CUSTOMER_KEYS_TABLE = "customer_keys"


def get_key_high_watermark(commit: Commit, table: str, key_col: str) -> int:
    """Record and return the highest key ever used in a table, including rows removed by a merge."""
    marker = f"highest_key:{table}"
    if table in commit:
        max_key = commit.with_replaced_rows(table).agg(F.max(key_col)).first()[0]
        commit.markers[marker] = max(max_key or 0, commit.markers.get(marker, 0))
    return commit.markers.get(marker, 0)


def extend_customer_keys(
    commit: Commit, customers_df: DataFrame, batch_date: date | None
) -> None:
    """Append new customer IDs to the key map, with surrogate keys above the high watermark."""
    ids_df = customers_df.select("customer_id").dropna().distinct()
    if CUSTOMER_KEYS_TABLE in commit:
        existing_df = semi_join(commit[CUSTOMER_KEYS_TABLE], ids_df, "customer_id")
        ids_df = anti_join(ids_df, existing_df, "customer_id")
    high_watermark = get_key_high_watermark(commit, CUSTOMER_KEYS_TABLE, "customer_sk")
    new_keys_df = with_surrogate_key(ids_df, "customer_sk", after=high_watermark)
    first_seen = F.lit(batch_date).cast("date")
    commit.append(
        CUSTOMER_KEYS_TABLE, new_keys_df.withColumn("first_batch_date", first_seen)
    )


def assign_customer_keys(warehouse: Warehouse, records: DataFrame) -> None:
    """Initialize the key map from the raw customers if needed, then assign keys batch by batch."""
    with logged_run(warehouse, "assign_customer_keys"):
        with warehouse.commit() as commit:
            if CUSTOMER_KEYS_TABLE not in commit:
                extend_customer_keys(commit, commit["raw_customers"], None)
        customers_df = landing.parse_accepted_records(
            landing.validate(records), "raw_customers"
        )
        incoming_df = materialize(customers_df.select("customer_id", "batch_date"))
        for batch_date in landing.delivery_dates(incoming_df):
            with warehouse.commit() as commit:
                extend_customer_keys(
                    commit,
                    landing.filter_by_batch_date(incoming_df, batch_date),
                    batch_date,
                )
