"""Aggregations with multiple exact distinct counts that shuffle non-skewed rows only once.

For distinct counts on several columns, Spark shuffles each row once per column. That distributes a
group of any size across all tasks, but only skewed groups need it. The rest are partitioned by key
and counted with `collect_set`. The skew threshold does not affect the results.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallhouse.operators.sieve import (
    build_duplicate_bloom_filter,
    split_by_bloom_filter,
)

CROWDED_ROWS = 200_000

# Group sizes are estimated by sampling one in every SAMPLE_STEP rows.
SAMPLE_STEP = 100

# Maps a column name to the SQL expression for its distinct count.
Distinct = Callable[[str], str]
Measures = Callable[[Distinct], Mapping[str, Column]]


def split_skewed_groups(
    rows: DataFrame, keys: Sequence[str], row_key: Sequence[str], *related: DataFrame
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Split `rows` and the `related` tables into skewed and non-skewed groups.

    `rows` should be cheap to scan, as it is sampled by its unique `row_key`. Its non-skewed part is
    returned partitioned by `keys`, so aggregating and joining it needs no further shuffle.
    """
    sample = rows.filter(F.pmod(F.hash(*row_key), F.lit(SAMPLE_STEP)) == 0)
    bloom_filter = build_duplicate_bloom_filter(
        sample, keys, CROWDED_ROWS // SAMPLE_STEP
    )
    skewed, non_skewed = zip(
        *(split_by_bloom_filter(df, bloom_filter, keys) for df in (rows, *related))
    )
    return list(skewed), [non_skewed[0].repartition(*keys), *non_skewed[1:]]


def aggregate_groups(
    rows: DataFrame, keys: Sequence[str], measures: Measures, row_key: str | None = None
) -> DataFrame:
    """Compute `measures` per group. Without the `row_key` column, treat all groups as skewed."""

    def aggregate(df: DataFrame, count_template: str) -> DataFrame:
        named_measures = measures(count_template.format).items()
        return df.groupBy(*keys).agg(
            *(measure.alias(name) for name, measure in named_measures)
        )

    count_distinct_sql = "count(DISTINCT {})"
    collect_set_sql = "BIGINT(size(collect_set({})))"
    if row_key not in rows.columns:
        return aggregate(rows, count_distinct_sql)
    (skewed,), (non_skewed,) = split_skewed_groups(rows, keys, [row_key])
    return aggregate(skewed, count_distinct_sql).unionByName(
        aggregate(non_skewed, collect_set_sql)
    )
