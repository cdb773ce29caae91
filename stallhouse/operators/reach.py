"""Count the distinct targets each member reaches through shared links (join keys such as order IDs).

A link with few members or few targets is light: the cost of joining its two sides is linear in its
row count. A heavy link is skewed on both sides and is never joined row by row. Members with the
same set of heavy links are equivalent, as are targets, so distinct sets are joined instead of rows.
The threshold between light and heavy does not affect the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse.operators.joins import lookup_join, semi_join, anti_join
from stallhouse.operators.sieve import (
    build_duplicate_bloom_filter,
    split_by_bloom_filter,
)
from stallhouse.session import materialize, scratch_folder
from stallhouse.storage.files import TemporaryFolder

MAX_LIGHT_LINK_ROWS = 32


def find_heavy_links(
    members_df: DataFrame,
    targets_df: DataFrame,
    link_col: str,
    threshold: int = MAX_LIGHT_LINK_ROWS,
) -> DataFrame:
    """Return the `link_col` values that have more than `threshold` rows on both sides."""
    links_df = members_df.selectExpr(link_col, "true AS side").union(
        targets_df.selectExpr(link_col, "false")
    )
    links_df = links_df.dropna()
    candidates_df, _ = split_by_bloom_filter(
        links_df,
        build_duplicate_bloom_filter(
            links_df.filter("NOT side"), [link_col], threshold
        ),
        [link_col],
    )
    min_side_count = F.least(F.count_if("side"), F.count_if(~F.col("side"))).alias(
        "fewer"
    )
    return (
        candidates_df.groupBy(link_col)
        .agg(min_side_count)
        .filter(F.col("fewer") > threshold)
        .select(link_col)
    )


def _build_heavy_link_sets(
    df: DataFrame, heavy_links_df: DataFrame, set_col: str, scratch: TemporaryFolder
) -> tuple[DataFrame, DataFrame]:
    """Return each entity's heavy-link set ID (a 128-bit hash) and the links in each distinct set."""
    entity_col, link_col = df.columns
    df = materialize(semi_join(df, heavy_links_df, link_col).distinct(), scratch)
    hash_parts = [
        F.hex(F.bit_xor(F.xxhash64(F.lit(seed), link_col))) for seed in (1, 2)
    ]
    sets_df = materialize(
        df.groupBy(entity_col).agg(F.concat_ws("-", *hash_parts).alias(set_col)),
        scratch,
    )
    return (
        sets_df,
        lookup_join(df, sets_df, entity_col).select(set_col, link_col).distinct(),
    )


def count_distinct_reachable(
    members_df: DataFrame, targets_df: DataFrame, heavy_links_df: DataFrame
) -> DataFrame:
    """Return the `count` of distinct reachable targets per member, omitting members with none.

    The inputs have the columns (member, link), (target, link) and (link). Duplicate rows are
    allowed, and rows containing nulls are ignored.
    """
    members_df = members_df.dropna()
    targets_df = targets_df.dropna()
    (member_col, link_col), (target_col, _) = members_df.columns, targets_df.columns
    distinct_count = F.count_distinct(target_col).alias("count")
    if heavy_links_df.isEmpty():
        return (
            lookup_join(members_df, targets_df, link_col, how="inner")
            .groupBy(member_col)
            .agg(distinct_count)
        )

    with scratch_folder(members_df.sparkSession) as scratch:
        heavy_links_df = materialize(heavy_links_df, scratch)
        member_sets_df, member_links_df = _build_heavy_link_sets(
            members_df, heavy_links_df, "member_set", scratch
        )
        target_sets_df, target_links_df = _build_heavy_link_sets(
            targets_df, heavy_links_df, "thing_set", scratch
        )
        set_pairs_df = (
            lookup_join(member_links_df, target_links_df, link_col, how="inner")
            .drop(link_col)
            .distinct()
        )
        set_pairs_df = materialize(set_pairs_df, scratch)
        set_sizes_df = lookup_join(
            set_pairs_df, target_sets_df.groupBy("thing_set").count(), "thing_set"
        )
        set_totals_df = set_sizes_df.groupBy("member_set").agg(
            F.sum("count").alias("count")
        )
        heavy_counts_df = lookup_join(
            member_sets_df, set_totals_df, "member_set", how="inner"
        ).drop("member_set")

        light_pairs_df = lookup_join(
            anti_join(members_df, heavy_links_df, link_col),
            targets_df,
            link_col,
            how="inner",
        )
        light_pairs_df = lookup_join(
            lookup_join(light_pairs_df, member_sets_df, member_col),
            target_sets_df,
            target_col,
        )
        light_only_counts_df = (
            anti_join(light_pairs_df, set_pairs_df, "member_set", "thing_set")
            .groupBy(member_col)
            .agg(distinct_count)
        )
        totals_df = (
            heavy_counts_df.union(light_only_counts_df)
            .groupBy(member_col)
            .agg(F.sum("count").alias("count"))
        )
        return materialize(totals_df)
