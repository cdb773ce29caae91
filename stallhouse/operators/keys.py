"""Natural and surrogate keys.

Rows that share a key are compared with aggregations rather than window functions: partial
aggregation reduces a hot key to one row per task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from stallhouse.operators.joins import anti_join
from stallhouse.operators.sieve import (
    build_duplicate_bloom_filter,
    split_by_bloom_filter,
)
from stallhouse.session import materialize
from stallhouse.storage.files import TemporaryFolder


def key_not_null_sql(key: Sequence[str]) -> str:
    """Return a SQL predicate that is true when every key column is non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in key)


def _group_by_key(rows: DataFrame, key: Sequence[str]) -> GroupedData:
    return rows.filter(key_not_null_sql(key)).groupBy(*key)


def _non_key_struct_sql(
    rows: DataFrame, key: Sequence[str], sort_cols: Sequence[str] = ()
) -> str:
    """Return SQL for a struct of all non-key columns that sorts by `sort_cols` first."""
    other_cols = [column for column in rows.columns if column not in (*key, *sort_cols)]
    return f"struct({', '.join([*sort_cols, *other_cols])})"


def key_variants(rows: DataFrame, key: Sequence[str], *totals: Column) -> DataFrame:
    """Aggregate each non-null key into `first_variant`, `has_conflict` and any extra `totals`.

    `first_variant` is the minimum struct of the non-key columns.
    """
    struct_sql = _non_key_struct_sql(rows, key)
    return _group_by_key(rows, key).agg(
        F.expr(f"min({struct_sql}) AS first_variant"),
        F.expr(f"min({struct_sql}) != max({struct_sql}) AS has_conflict"),
        *totals,
    )


def get_conflict_free_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per non-null key whose rows are all identical under null-safe comparison."""
    return (
        key_variants(rows, key)
        .filter("NOT has_conflict")
        .select(*key, "first_variant.*")
    )


def get_latest_rows(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per non-null key according to the `order` columns; nulls sort lowest."""
    latest_df = _group_by_key(rows, key).agg(
        F.expr(f"max({_non_key_struct_sql(rows, key, order)}) AS _row")
    )
    return latest_df.select(*key, "_row.*")


def get_quarantined_rows(
    rows: DataFrame, kept: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the distinct rows whose key is not in `kept`, with a `quarantine_reason`."""
    reason = F.expr(f"if({key_not_null_sql(key)}, 'conflicting_key', 'null_key')")
    return (
        anti_join(rows, kept, *key).distinct().withColumn("quarantine_reason", reason)
    )


def split_by_key_validity(
    rows: DataFrame, key: Sequence[str], scratch: TemporaryFolder
) -> tuple[DataFrame, DataFrame]:
    """Split a table that is cheap to scan into deduplicated valid rows and quarantined rows.

    Duplicate detection shuffles only key hashes. Rows with a unique key bypass the shuffle, however
    often the results are read. The results are valid for the lifetime of `scratch`.
    """
    bloom_filter = materialize(
        build_duplicate_bloom_filter(rows.filter(key_not_null_sql(key)), key), scratch
    )
    candidates_df, unique_df = split_by_bloom_filter(
        rows, bloom_filter, key, also=f"NOT ({key_not_null_sql(key)})"
    )
    candidates_df = materialize(candidates_df, scratch)
    conflict_free_df = materialize(get_conflict_free_rows(candidates_df, key), scratch)
    return conflict_free_df.unionByName(unique_df), get_quarantined_rows(
        candidates_df, conflict_free_df, key
    )


def deduplicate_rows(
    rows: DataFrame, key: Sequence[str], scratch: TemporaryFolder
) -> DataFrame:
    """Drop exact duplicates, like `rows.distinct()`, from a table that is cheap to scan.

    A row with a unique key cannot be a duplicate, so only its key hash is shuffled. The result is
    valid for the lifetime of `scratch`.
    """
    candidates_df, unique_df = split_by_bloom_filter(
        rows, materialize(build_duplicate_bloom_filter(rows, key), scratch), key
    )
    return candidates_df.distinct().unionByName(unique_df)


def with_surrogate_key(
    rows: DataFrame, surrogate_key: str, order_by: Sequence[str] = (), after: int = 0
) -> DataFrame:
    """Prepend a column of unique, non-consecutive integers above `after`, without a shuffle.

    IDs are generated per partition, which is sufficient for rows written directly to a table.
    Otherwise, pass a unique `order_by` so that a recomputed task assigns the same IDs.
    """
    if order_by:
        rows = rows.sortWithinPartitions(*order_by)
    return rows.selectExpr(
        f"monotonically_increasing_id() + {after + 1}L AS {surrogate_key}", "*"
    )


def with_stable_key(
    rows: DataFrame,
    existing_df: DataFrame,
    surrogate_key: str,
    key: Sequence[str],
    after: int,
) -> DataFrame:
    """Reuse each row's surrogate key from `existing_df`, or assign a new one above `after`."""
    joined_df = rows.join(
        existing_df.selectExpr(*key, f"{surrogate_key} AS _earlier"), list(key), "left"
    )
    keyed_df = with_surrogate_key(joined_df, surrogate_key, key, after)
    return keyed_df.selectExpr(
        f"coalesce(_earlier, {surrogate_key}) AS {surrogate_key}", *rows.columns
    )
