"""Checks for key constraints, which Parquet does not enforce. Each check returns its violations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse.operators.joins import union_all
from stallhouse.operators.keys import key_not_null_sql
from stallhouse.operators.sieve import (
    build_duplicate_bloom_filter,
    split_by_bloom_filter,
)


class ConstraintError(Exception):
    """Raised when tables about to be published violate constraints."""

    def __init__(self, violations: Mapping[str, int]):
        super().__init__(
            "; ".join(f"{name}: {count}" for name, count in violations.items())
        )
        self.violations = dict(violations)


def find_null_violations(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return rows in which a required column is null."""
    return df.filter(f"NOT ({key_not_null_sql(required_columns)})")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return non-null keys that occur more than once, with their `duplicate_count`.

    Keys with string columns are shuffled as hashes first; only candidate duplicates are shuffled
    in full.
    """
    df = df.filter(key_not_null_sql(keys)).select(*keys)
    if any(dtype == "string" for _, dtype in df.dtypes):
        df, _ = split_by_bloom_filter(df, build_duplicate_bloom_filter(df, keys), keys)
    counts = df.groupBy(*keys).agg(F.expr("count(*) AS duplicate_count"))
    return counts.filter("duplicate_count > 1")


def find_orphan_keys(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null foreign key values that are missing from `parent_df`."""
    return (
        df.select(key).dropna().distinct().join(parent_df.select(key), key, "left_anti")
    )


def enforce(violations: Mapping[str, DataFrame]) -> None:
    """Count all violations in a single query and raise `ConstraintError` if there are any."""
    combined = union_all(
        df.select(F.lit(name).alias("name")) for name, df in violations.items()
    )
    counts = combined.groupBy("name").count().collect()
    if counts:
        raise ConstraintError(dict(sorted(counts)))
