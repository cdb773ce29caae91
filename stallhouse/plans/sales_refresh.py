"""Incrementally refresh the sales mart by overwriting the month partitions that batches affect.

Distinct counts are not additive, so each affected month is re-aggregated from the merged raw rows.
Rows from other months are scanned but filtered out, and their mart files are left unchanged.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallhouse.model import marts, star
from stallhouse.model.catalog import Model, ValidatedModel
from stallhouse.operators.joins import lookup_join, semi_join, union_all
from stallhouse.operators.sieve import (
    hash_keys,
    build_bloom_filter,
    split_by_bloom_filter,
)
from stallhouse.plans.upserts import merge_raw
from stallhouse.session import run_in_parallel, materialize, scratch_folder
from stallhouse.sources.schemas import Tables
from stallhouse.storage.audit import logged_run
from stallhouse.storage.files import TemporaryFolder
from stallhouse.storage.warehouse import Commit, Snapshot, Warehouse

SALES_MART = "mart_sales_performance"
UNDATED_MONTH_KEY = 0

_MERGED_TABLES = (
    "raw_orders",
    "raw_order_items",
    "raw_customers",
    "raw_products",
    "raw_sellers",
)
_INPUTS = (
    *_MERGED_TABLES,
    "raw_category_translation",
    "product_updates",
    "seller_updates",
)
_MARKER = "refresh_sales_months"
_UNDATED_ORDERS_TABLE = "sales_without_date"


def _month_key(year_col: str, month_col: str) -> Column:
    return F.expr(f"coalesce({year_col} * 100 + {month_col}, {UNDATED_MONTH_KEY})")


def _month_key_from_date(date_col: str) -> Column:
    return _month_key(f"year({date_col})", f"month({date_col})").alias("month_key")


def _build_model_from_raw(
    snapshot: Snapshot, scratch: TemporaryFolder, **filtered_tables: DataFrame
) -> Model:
    """Build the model from the raw layer, since the stored star schema may be stale.

    If change feeds have been merged, products and sellers use their current version, as they would
    after a full build. That version is derived from all sales, not just `filtered_tables`.
    """
    tables = {name: snapshot[name] for name in _INPUTS if name in snapshot}
    full_model = Model(tables)
    model = ValidatedModel(tables | filtered_tables, scratch)
    if "product_updates" in snapshot:
        model.reuse(
            "accepted_products", full_model["product_history"].filter("is_current")
        )
    if "seller_updates" in snapshot:
        model.reuse(
            "accepted_sellers", full_model["seller_region_history"].filter("is_current")
        )
    return model


def _store_months(
    commit: Commit, tables: Tables, months: Sequence[int] | None = None
) -> None:
    """Overwrite the given month partitions (default: all) and record the undated order IDs."""
    sales_df = star.sales(tables, *marts.SALES_ROLES)
    if months is not None:
        sales_df = sales_df.filter(_month_key_from_date("purchase_date").isin(months))
    mart_df = marts.summarize_sales(sales_df)
    partition_key = _month_key("year", "month")
    write_tasks = [
        partial(commit.replace_partitions, SALES_MART, mart_df, partition_key, months)
    ]
    if months is None or UNDATED_MONTH_KEY in months:
        dated_df = tables["order_headers"].filter("purchase_date IS NOT NULL")
        undated_df = (
            tables["raw_order_items"]
            .select("order_id")
            .subtract(dated_df.select("order_id"))
        )
        write_tasks.append(partial(commit.replace, _UNDATED_ORDERS_TABLE, undated_df))
    run_in_parallel(commit.spark, write_tasks)


def _ensure_mart_current(commit: Commit, scratch: TemporaryFolder) -> None:
    """Fully rebuild the mart from the commit's base snapshot unless it is already up to date."""
    if commit.base.markers.get(_MARKER) != commit.base.versions([*_INPUTS, SALES_MART]):
        _store_months(commit, _build_model_from_raw(commit.base, scratch))


def _find_affected_orders(base_tables: Tables, changes: Tables) -> DataFrame:
    """Return IDs of upserted orders and of those with an upserted item, customer, product or seller."""
    items_df = base_tables["raw_order_items"]
    return union_all(
        df.select("order_id")
        for df in (
            changes["raw_orders"],
            changes["raw_order_items"],
            semi_join(
                base_tables["raw_orders"], changes["raw_customers"], "customer_id"
            ),
            semi_join(items_df, changes["raw_products"], "product_id"),
            semi_join(items_df, changes["raw_sellers"], "seller_id"),
        )
    ).distinct()


def _find_affected_months(
    base_tables: Tables, changes: Tables, affected_ids_df: DataFrame
) -> list[int]:
    """Return the affected orders' old and new months as yyyyMM, at most one of each per order.

    A missing order maps to `UNDATED_MONTH_KEY`.
    """
    orders_model = Model(
        {
            "raw_orders": semi_join(
                base_tables["raw_orders"], affected_ids_df, "order_id"
            )
        }
    )
    headers_df = lookup_join(affected_ids_df, orders_model["order_headers"], "order_id")
    old_months_df = headers_df.select(_month_key_from_date("purchase_date"))
    new_months_df = changes["raw_orders"].select(
        _month_key_from_date("order_purchase_timestamp")
    )
    return sorted(
        row.month_key for row in old_months_df.union(new_months_df).distinct().collect()
    )


def _build_model_for_months(
    snapshot: Snapshot,
    months: Sequence[int],
    affected_ids_df: DataFrame,
    scratch: TemporaryFolder,
) -> Model:
    """Build the model from these months' candidate orders, their items and dimension members.

    All rows of a key are kept or dropped together, so duplicates and conflicts are detected as in
    the full tables. Bloom filters select the keys without a shuffle. A false-positive order keeps
    all its rows and is removed later by the month filter.
    """
    month_orders_df = snapshot["raw_orders"].filter(
        _month_key_from_date("order_purchase_timestamp").isin(months)
    )
    undated_dfs = (
        [snapshot[_UNDATED_ORDERS_TABLE], affected_ids_df]
        if UNDATED_MONTH_KEY in months
        else []
    )
    order_ids_df = union_all(
        df.select("order_id") for df in (month_orders_df, *undated_dfs)
    )

    def build_key_filter(df: DataFrame, key: str) -> DataFrame:
        return materialize(build_bloom_filter(hash_keys(df, [key])), scratch)

    order_bloom_filter = build_key_filter(order_ids_df, "order_id")

    def filter_by_orders(table: str) -> DataFrame:
        matched_df, _ = split_by_bloom_filter(
            snapshot[table], order_bloom_filter, ["order_id"]
        )
        return materialize(matched_df, scratch)

    def filter_dimension(
        entity: str, referencing_df: DataFrame
    ) -> tuple[str, DataFrame]:
        table, key = f"raw_{entity}s", f"{entity}_id"
        matched_df, _ = split_by_bloom_filter(
            snapshot[table], build_key_filter(referencing_df, key), [key]
        )
        return table, materialize(matched_df, scratch)

    filter_tasks = [
        partial(filter_by_orders, table) for table in ("raw_orders", "raw_order_items")
    ]
    orders_df, items_df = run_in_parallel(snapshot.spark, filter_tasks)
    references = {"customer": orders_df, "product": items_df, "seller": items_df}
    dimensions = dict(
        run_in_parallel(
            snapshot.spark,
            [partial(filter_dimension, *ref) for ref in references.items()],
        )
    )
    return _build_model_from_raw(
        snapshot, scratch, raw_orders=orders_df, raw_order_items=items_df, **dimensions
    )


def refresh_sales_mart(warehouse: Warehouse, records: DataFrame) -> list[int]:
    """Merge landing records into the raw layer, refresh the mart and return the replaced months.

    The merge and the new partitions are committed atomically, so a failed refresh is safe to rerun.
    """
    with (
        logged_run(warehouse, "refresh_sales_mart"),
        warehouse.commit() as commit,
        scratch_folder(warehouse.spark) as scratch,
    ):
        merge_task = partial(merge_raw, commit, records, _MERGED_TABLES)
        changes, _ = run_in_parallel(
            commit.spark, [merge_task, partial(_ensure_mart_current, commit, scratch)]
        )
        affected_ids_df = materialize(
            _find_affected_orders(commit.base, changes), scratch
        )
        months = _find_affected_months(commit.base, changes, affected_ids_df)
        if months:
            _store_months(
                commit,
                _build_model_for_months(commit, months, affected_ids_df, scratch),
                months,
            )
        commit.markers[_MARKER] = commit.versions([*_INPUTS, SALES_MART])
    return months
