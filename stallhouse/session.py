"""Spark session setup and helpers for shared scratch storage, caching and parallel actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stallhouse.storage.files import TemporaryFolder

Result = TypeVar("Result")

# Performance tuning for large, skewed and long-running jobs. These settings do not affect results.
RECOMMENDED_SETTINGS = {
    # Let AQE detect and split skewed partitions, even with more than 2,000 shuffle partitions.
    # Rows that share a key compress well, so the skew threshold must be lower than the default.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Use a shuffled hash join to avoid sorting when all partitions on one side are small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Store streaming state on disk, since no watermark bounds its size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Reduce per-query overhead, since a build plans dozens of similar queries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# IDs dominate table size. Spark's default codec cannot compress them, while zstd halves their size.
TABLE_CODEC = "zstd"

_MAX_PARALLEL_ACTIONS = 16


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session with the recommended settings and any `overrides`."""
    options = {**RECOMMENDED_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("stallhouse").config(map=options).getOrCreate()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`, which only local mode may leave unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None and sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return checkpoint_dir or tempfile.gettempdir()


def scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a temporary folder on shared storage, deleted on context or application exit."""
    return TemporaryFolder(spark, _get_checkpoint_dir(spark))


def materialize(rows: DataFrame, folder: TemporaryFolder | None = None) -> DataFrame:
    """Write `rows` to a temporary Parquet table that survives executor loss, and read it back.

    Unlike a cache or a checkpoint, a table supports column pruning and gives Spark accurate size
    statistics for choosing broadcast joins.
    """
    spark = rows.sparkSession
    path = f"{(folder or scratch_folder(spark)).path}/{uuid.uuid4().hex}"
    rows.write.parquet(path, compression=TABLE_CODEC)
    return spark.read.schema(rows.schema).parquet(path)


class Iterates:
    """Context manager that materializes each iteration's result, retaining only the latest."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._latest = ExitStack()

    def __enter__(self) -> "Iterates":
        return self

    def __exit__(self, *_: object) -> None:
        self._latest.close()

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, then delete the previous iteration's table."""
        with self._latest.pop_all():
            return materialize(
                rows, self._latest.enter_context(scratch_folder(self._spark))
            )


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a `with` block."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value != changes[key]:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist `rows` for reuse within a `with` block, and unpersist on exit."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, raising the first error after all finish."""
    with ThreadPoolExecutor(max_workers=_MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
