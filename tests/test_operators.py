"""Check the generic operators against brute-force results and under data skew."""

import random
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stallhouse.operators import constraints, history, keys
from stallhouse.operators.components import connected_components
from stallhouse.operators.geometric_median import compute_geometric_medians
from stallhouse.operators.joins import lookup_join, semi_join, anti_join
from stallhouse.operators.ranking import top_n, total_above
from stallhouse.operators.reach import count_distinct_reachable, find_heavy_links
from stallhouse.session import settings
from tests.brute_force import find_components, min_total_distance, total_distance
from tests.support import (
    SMALL_PARTITIONS_CONF,
    collect_by_key,
    get_final_plan,
    collect_rows,
    collect_values,
)


@pytest.fixture
def table(spark):
    def create_df(column_names, rows):
        return spark.createDataFrame(
            pa.table(list(zip(*rows)), names=column_names.split())
        )

    return create_df


def test_null_join_keys_never_match(table):
    left_df = table("k", [(1,), (2,), (None,)])
    right_df = table("k v", [(1, "a"), (None, "b")])
    assert collect_rows(lookup_join(left_df, right_df, "k")) == [
        (None, None),
        (1, "a"),
        (2, None),
    ]
    assert collect_values(semi_join(left_df, right_df, "k"), "k") == [1]
    assert collect_values(anti_join(left_df, right_df, "k"), "k") == [None, 2]


@pytest.mark.parametrize("kind", ["int", "decimal(10,2)", "double"])
def test_semi_join_coerces_key_types_like_native_join(spark, kind):
    left_df = spark.range(3).selectExpr(f"CAST(id AS {kind}) AS id")
    right_df = spark.range(1, 9)
    assert (
        semi_join(left_df, right_df, "id").count()
        == semi_join(right_df, left_df, "id").count()
        == 2
    )


@pytest.mark.parametrize("light_rows", [0, 4, 1000])
def test_count_distinct_reachable_is_exact_for_any_heavy_link_threshold(
    table, light_rows
):
    rng = random.Random(3)
    members, targets = (
        [(rng.randrange(40), int(rng.expovariate(0.08))) for _ in range(150)]
        + [(1, None)]
        for _ in range(2)
    )
    input_dfs = table("member link", members), table("thing link", targets)
    counts_df = count_distinct_reachable(
        *input_dfs, find_heavy_links(*input_dfs, "link", light_rows)
    )
    pairs = {(m, t) for m, a in members for t, b in targets if a == b and a is not None}
    assert collect_by_key(counts_df, "member", "count") == Counter(
        member for member, _ in pairs
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_lookup_join_splits_skewed_partitions_with_aggregated_lookup(spark, hot_key):
    key_expr = f"if(id % 3 = 0, {hot_key}, id) AS k"
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(key_expr, "md5(STRING(id))")
    counts_df = spark.range(60_000).groupBy(F.expr("id DIV 2 AS k")).count()
    joined_df = lookup_join(
        lookup_join(skewed_df, counts_df, "k"), counts_df.toDF("k", "again"), "k"
    )
    with settings(spark, SMALL_PARTITIONS_CONF):
        assert "skew=true" not in get_final_plan(skewed_df.join(counts_df, "k", "left"))
        assert get_final_plan(joined_df).count("skew=true") == 2


def test_removes_duplicates_and_quarantines_conflicts_with_reason(table):
    valid_rows = [(1, "x", None), (1, "x", None), (2, None, None)]
    invalid_rows = [(3, "x", None), (3, None, "x"), (3, None, "x"), (None, "x", "y")]
    df = table("k a b", valid_rows + invalid_rows)
    valid_df = keys.get_conflict_free_rows(df, ["k"])
    assert collect_rows(valid_df) == [(1, "x", None), (2, None, None)]
    assert collect_rows(
        keys.get_quarantined_rows(df, valid_df, ["k"]), "k", "quarantine_reason"
    ) == [
        (None, "null_key"),
        (3, "conflicting_key"),
        (3, "conflicting_key"),
    ]


def test_get_latest_rows_returns_entire_row_including_nulls(table):
    df = table(
        "k value n", [(1, "old", 1), (1, None, 2), (1, "z", None), (None, "x", 9)]
    )
    assert collect_rows(keys.get_latest_rows(df, ["k"], ["n"]), "k", "value") == [
        (1, None)
    ]


def test_with_stable_key_preserves_existing_keys_and_assigns_higher_ones(spark):
    existing_df = spark.range(50).selectExpr("id", "50 - id AS sk")
    sk_by_id = collect_by_key(
        keys.with_stable_key(spark.range(25, 99), existing_df, "sk", ["id"], 50),
        "id",
        "sk",
    )
    assert len(set(sk_by_id.values())) == 74
    assert all(
        sk == 50 - natural_key if natural_key < 50 else sk > 50
        for natural_key, sk in sk_by_id.items()
    )


def test_enforce_reports_violation_count_per_failed_constraint(table):
    child_df = table("k", [(1,), (1,), (2,), (None,), (None,)])
    parent_df = table("k", [(1,)])
    with pytest.raises(constraints.ConstraintError) as exc_info:
        constraints.enforce(
            {
                "required": constraints.find_null_violations(child_df, ["k"]),
                "unique": constraints.find_duplicate_keys(child_df, ["k"]),
                "foreign": constraints.find_orphan_keys(child_df, parent_df, "k"),
                "sound": constraints.find_duplicate_keys(parent_df, ["k"]),
            }
        )
    assert exc_info.value.violations == {"required": 2, "unique": 1, "foreign": 1}


def test_sum_weights_above_matches_brute_force(table):
    rng = random.Random(5)
    values = [None, 7] * 150 + rng.choices(range(-9, 9), k=150)
    values += rng.choices(range(99_900, 100_400), k=150)
    expected = {
        value: (
            0
            if value is None
            else sum(other is None or other > value for other in values)
        )
        for value in values
    }
    totals_df = total_above(table("v", [(value,) for value in values]), "v", F.lit(1))
    assert collect_by_key(totals_df, "v", "total_above") == expected


def test_top_n_breaks_ties_by_name_and_sorts_nulls_last(table):
    df = table(
        "name v", [("b", 2), (None, 2), ("a", 2), ("c", None), ("d", 3), ("e", None)]
    )
    name_by_rank = collect_by_key(top_n(df, 5, "v", "name"), "position", "name")
    assert name_by_rank == {1: "d", 2: "a", 3: "b", 4: None, 5: "c"}


def day(offset):
    return date(2018, 1, 1) + timedelta(offset)


def test_as_of_join_includes_valid_from_and_returns_null_in_gaps(table):
    versions = [
        (1, day(2), day(4), "a"),
        (1, day(4), day(5), None),
        (1, day(6), day(7), "c"),
    ]
    dates_df = table(
        "k day", [(k, day(n)) for k in (1, 2, None) for n in range(8)] + [(1, None)]
    )
    joined_df = history.as_of(
        dates_df, "k", "day", table("k valid_from valid_to v", versions)
    )
    assert joined_df.count() == 25
    matched_rows = collect_rows(joined_df.dropna(subset="v"))
    assert matched_rows == [(1, day(2), "a"), (1, day(3), "a"), (1, day(6), "c")]


def test_find_invalid_versions_detects_gaps_overlaps_and_wrong_current_flags(table):
    first_versions = {
        "sound": (5, False),
        "gap": (4, False),
        "overlap": (6, False),
        "flag": (5, True),
    }
    versions = [
        (k, day(0), day(end), is_current)
        for k, (end, is_current) in first_versions.items()
    ]
    versions += [(k, day(5), date.max, True) for k in first_versions] + [
        ("ended", day(0), day(1), False)
    ]
    invalid_df = history.find_invalid_versions(
        table("k valid_from valid_to is_current", versions), "k"
    )
    assert collect_values(invalid_df, "k") == ["ended", "flag", "gap", "overlap"]


def test_connected_components_handles_path_star_and_random_graphs(spark, table):
    rng = random.Random(9)
    edges = [(node, node + 1) for node in range(1500)]
    edges += [(2000, node) for node in range(2001, 3000)]
    edges += [
        (rng.randrange(4000, 5000), rng.randrange(4000, 5000)) for _ in range(500)
    ]
    degenerate_edges = [(7000, 7000), (7001, None), *edges[:50]]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_markers = set(checkpoint_dir.rglob("_SUCCESS"))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        components_df = connected_components(
            table("a b", edges + degenerate_edges), block_edges=40
        )
    assert len(set(checkpoint_dir.rglob("_SUCCESS")) - existing_markers) == 1
    labels = collect_by_key(components_df, "node", "component")
    actual = {
        frozenset(n for n in labels if labels[n] == label)
        for label in set(labels.values())
    }
    assert actual == find_components([(a, b) for a, b in edges if a != b])
    assert all(labels[label] == label for label in labels.values())


def test_connected_components_is_empty_with_only_self_loops(table):
    assert connected_components(table("a b", [("x", "x")])).isEmpty()


def test_geometric_medians_are_within_tolerance_for_edge_cases(table):
    rng = np.random.default_rng(2)
    point_sets = {
        "one": [(3, 4)],
        "two": [(0, 0), (1, 1)],
        "in a line": [(0, 0), (1, 0), (2, 0), (50, 0), (900, 0)],
        "mean on a point": [(x - 146, -23) for x in (2, 3, 4, 5, 11)],
        "at a point": [(0, 0), (1, 0), (-0.5, 0.866), (-0.5, -0.866)],
        "nearly at a corner": [(0, 0), (1, 0), (-0.49, 0.872)],
        "tiny": 1e-9 * rng.normal(size=(20, 2)) - 23,
        "outliers": [
            *(0.01 * rng.normal(size=(40, 2)) - 23),
            (0, 0),
            (46, 23),
            (-999, 999),
        ],
        "two towns": [
            *(0.01 * rng.normal(size=(51, 2))),
            *(0.01 * rng.normal(size=(50, 2)) + 9),
        ],
        "three towns": np.repeat([(0, 0), (9, 0), (0, 9)], 60, 0)
        + rng.normal(size=(180, 2)),
        "crowded": rng.normal(size=(20_000, 2)),
    }
    points_df = table(
        "key x y",
        [(k, float(x), float(y)) for k in point_sets for x, y in point_sets[k]],
    )
    medians = compute_geometric_medians(points_df).collect()
    assert sorted(row.key for row in medians) == sorted(point_sets)
    for key, count, x, y, distance in medians:
        assert count == len(point_sets[key])
        assert distance == pytest.approx(
            total_distance(point_sets[key], (x, y)), rel=1e-12
        )
        assert distance <= min_total_distance(point_sets[key]) * 1.001 + 1e-6, key
