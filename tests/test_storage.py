"""Tests for warehouse commits, the run log and table maintenance."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stallhouse.session import materialize, scratch_folder
from stallhouse.storage import upkeep
from stallhouse.storage.audit import LoadError, logged_run, read_run_log
from stallhouse.storage.warehouse import MAX_PATCHES, ConcurrentWriteError
from tests.support import collect_by_key, collect_rows, collect_values


@pytest.fixture
def rows(spark):
    return lambda start, end, value: spark.range(start, end, 1, 1).withColumn(
        "v", F.lit(value)
    )


def test_commits_are_atomic_and_snapshots_are_isolated(warehouse, rows):
    with warehouse.commit() as commit:
        commit.replace("a", rows(0, 1, "old"))
    old_snapshot = warehouse.snapshot()
    with warehouse.commit() as commit:
        commit.replace("a", rows(0, 1, "new"))
        commit.replace("b", commit["a"])
        assert list(warehouse.snapshot()) == ["a"]
        assert collect_values(warehouse.table("a"), "v") == ["old"]
    assert collect_values(warehouse.table("b"), "v") == ["new"]
    assert collect_values(old_snapshot["a"], "v") == ["old"]


def test_concurrent_commits_conflict_only_on_the_same_table(warehouse, rows):
    with warehouse.commit() as outer_commit, warehouse.commit() as inner_commit:
        outer_commit.replace("a", rows(0, 1, "slow"))
        inner_commit.replace("b", rows(0, 1, "quick"))
    assert sorted(warehouse.snapshot()) == ["a", "b"]
    raises_conflict = pytest.raises(ConcurrentWriteError)
    with (
        raises_conflict
    ), warehouse.commit() as outer_commit, warehouse.commit() as inner_commit:
        outer_commit.append("a", rows(1, 2, "lost"))
        inner_commit.append("a", rows(1, 2, "quick"))
    assert collect_values(warehouse.table("a"), "v") == ["quick", "slow"]


def test_repeated_upserts_keep_latest_values_without_rewriting_base_files(
    warehouse, rows
):
    with warehouse.commit() as commit:
        commit.replace("a", rows(0, 30, -1).union(rows(0, 30, -2)))
        base_folders = commit.tables["a"].folders
        for i in range(MAX_PATCHES + 2):
            commit.upsert("a", rows(i, 20, i), ["id"])
    assert commit.tables["a"].folders == base_folders
    assert len(commit.tables["a"].patches) < MAX_PATCHES
    updated_rows = [(key, min(key, MAX_PATCHES + 1)) for key in range(20)]
    unchanged_rows = [(key, value) for key in range(20, 30) for value in (-2, -1)]
    assert collect_rows(warehouse.table("a")) == updated_rows + unchanged_rows


def test_replaces_only_specified_partitions(warehouse, rows):
    with warehouse.commit() as commit:
        commit.replace_partitions("a", rows(0, 3, "old"), F.col("id"))
        commit.replace_partitions("a", rows(2, 4, "new"), F.col("id"), only=[1, 2, 3])
    assert collect_by_key(warehouse.table("a"), "id", "v") == {
        0: "old",
        2: "new",
        3: "new",
    }
    assert upkeep.compact(warehouse) == upkeep.find_unused_paths(warehouse) == []


def test_compaction_preserves_rows_and_retains_old_files(warehouse, rows):
    with warehouse.commit() as commit:
        commit.replace("a", rows(0, 2, "first"))
        commit.append("a", rows(2, 4, "second").withColumn("extra", F.lit(1)))
        commit.upsert("a", rows(1, 3, "third"), ["id"])
    before = warehouse.snapshot()
    assert upkeep.compact(warehouse) == ["a"]
    after = warehouse.snapshot()
    expected = [
        (0, "first", None),
        (1, "third", None),
        (2, "third", None),
        (3, "second", 1),
    ]
    assert collect_rows(after["a"]) == collect_rows(before["a"]) == expected
    assert after.versions(["a"]) == before.versions(["a"])
    old_paths = [
        *before.tables["a"].folders,
        *before.tables["a"].patches,
        "manifests/000000000001.json",
    ]
    assert set(upkeep.find_unused_paths(warehouse)) == {
        f"{warehouse.root}/{path}" for path in old_paths
    }


def test_run_log_returns_latest_status_per_run(warehouse):
    assert read_run_log(warehouse).isEmpty()
    with pytest.raises(LoadError), logged_run(warehouse, "refused"):
        raise LoadError("missing_file", "No file")
    with logged_run(warehouse, "done") as run:
        run.rows_loaded = 5
    with logged_run(warehouse, "open"):
        columns = ("status", "rows_loaded", "failure_kind", "error_message")
        assert collect_by_key(read_run_log(warehouse), "job_name", *columns) == {
            "refused": ("FAILED", 0, "missing_file", "No file"),
            "done": ("SUCCESS", 5, None, None),
            "open": ("RUNNING", 0, None, None),
        }


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    files = materialize(rows(0, 1, "x")).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_context_removes_only_its_own_folder(spark, rows):
    other_scratch = scratch_folder(spark)
    with scratch_folder(spark) as scratch:
        assert collect_values(materialize(rows(0, 1, "x"), scratch), "v") == ["x"]
    assert Path(other_scratch.path).exists() and not Path(scratch.path).exists()
