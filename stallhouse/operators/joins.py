"""Join helpers that handle skewed keys."""

import zlib
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join the non-key columns of `lookup_df` to `df`, handling skew from hot or null keys in `df`.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A lookup table just aggregated
    by the join key, or a second join on it, would prevent that. Also matching on a hash of the key,
    with a join-specific seed, meets both conditions without changing the result.
    Spark still broadcasts `lookup_df` if it is small enough.
    """
    right_keys = [f"_{column}" for column in keys]
    seed = zlib.crc32(" ".join([how, *lookup_df.columns]).encode())

    def build_hash_sql(columns: Iterable[str], other_df: DataFrame) -> str:
        # Hashes depend on the data type, so widen both sides to their common comparison type.
        dtypes = [other_df.schema[column].dataType.simpleString() for column in keys]
        widened = [
            f"coalesce({name}, CAST(NULL AS {dtype}))"
            for name, dtype in zip(columns, dtypes)
        ]
        return f"hash({seed}, {', '.join(widened)})"

    conditions = [
        f"{left_key} = {right_key}" for left_key, right_key in zip(keys, right_keys)
    ]
    conditions.append(
        f"{build_hash_sql(keys, lookup_df)} = {build_hash_sql(right_keys, df)}"
    )
    renamed = lookup_df.withColumnsRenamed(dict(zip(keys, right_keys)))
    return df.join(renamed, F.expr(" AND ".join(conditions)), how).drop(*right_keys)


def semi_join(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Return rows whose key exists in `lookup_df`, which should have few duplicates per key."""
    return lookup_join(df, lookup_df.select(*keys), *keys, how="left_semi")


def anti_join(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Return rows whose key is null or has no match in `lookup_df`."""
    return lookup_join(df, lookup_df.select(*keys), *keys, how="left_anti")


def prefilter_by_keys(
    large_df: DataFrame, small_df: DataFrame, *keys: str
) -> DataFrame:
    """Filter `large_df` to the keys in `small_df`, which may contain duplicates.

    Spark cannot broadcast the left side of a left or anti join, so it would shuffle the whole
    large table for one incremental batch. With this prefilter the table is only scanned, as long
    as the distinct keys are small enough to broadcast.
    """
    return semi_join(large_df, small_df.select(*keys).distinct(), *keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
