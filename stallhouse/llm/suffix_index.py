"""An incremental index of long repeated substrings, built from levels of sparse suffix arrays.

Each batch of documents gets its own suffix array, which is merge-joined against the existing levels
and then added as a new level. Two levels with the same batch count are merged (Bentley and Saxe,
1980), so `n` batches produce about `log n` levels and each entry is rewritten about `log n` times.

The arrays hold only suffixes that start at a minimizer (Grabowski and Raniszewski, "Sampled suffix
array with minimizers", 2017). Each window of `min_bytes` selects one suffix based only on its
content, so identical windows select suffixes with the same head (fixed-length prefix) and no repeat
is missed. Arrays are sorted and deduplicated by head. All levels use the same bucketing, so Spark
can join them without a shuffle.
"""

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallhouse.llm.batches import (
    GOLDEN_RATIO_64,
    to_binary_array,
    sliding_uint64,
    flatten_bytes,
    iter_chunks,
    ragged_indices,
)
from stallhouse.llm.tables import LOW_DISK_WRITE_CONF, stored
from stallhouse.operators.joins import semi_join, union_all
from stallhouse.session import scratch_folder, settings
from stallhouse.storage.files import HadoopFileSystem

# A suffix's leading bytes, and the run of `windows` that selected it, from byte offset `start`.
_SUFFIXES_SCHEMA = "head binary, doc_id bigint, start int, windows int"
_MATCHES_SCHEMA = "head_hash bigint, doc_id bigint, start int, windows int"
_POSITION_COLUMNS = ("doc_id", "start", "windows")
_BLOCK_WINDOWS = 1 << 16

# Longer heads give denser arrays and fewer false positives. Final results are unaffected.
HEAD_BYTES = 24

_SETTINGS = LOW_DISK_WRITE_CONF | {
    # Preserve the stored bucketing and sort order when scanning levels.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    # Keep the fast explicit sort by head, which the writer's slower sort would otherwise replace.
    "spark.sql.optimizer.plannedWrite.enabled": "false",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.parquet.compression.codec": "snappy",
}


def _find_minimizers(data: np.ndarray, min_bytes: int, head_bytes: int) -> np.ndarray:
    """Return the offset of the lowest-hash head in each window of `data` (leftmost on ties)."""
    num_candidates = min_bytes - head_bytes + 1
    minima = sliding_uint64(data)[: len(data) - head_bytes + 1] * GOLDEN_RATIO_64
    minima &= np.uint64(0xFFFFFFFF00000000)
    minima |= np.arange(len(minima), dtype=np.uint64)
    width = 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return minima.astype(np.uint32)


def iter_window_runs(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int, head_bytes: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield runs of consecutive windows that share a minimizer, one block at a time.

    Each tuple holds the runs' heads, document indices, start offsets and window counts.
    """
    is_valid_start = np.ones(len(data), bool)
    doc_indices, tail_offsets = ragged_indices(
        np.minimum(np.diff(offsets), min_bytes - 1)
    )
    is_valid_start[offsets[doc_indices + 1] - 1 - tail_offsets] = False
    for block_start in range(0, len(data) - min_bytes + 1, _BLOCK_WINDOWS):
        block = data[block_start : block_start + _BLOCK_WINDOWS + min_bytes - 1]
        minimizers = _find_minimizers(block, min_bytes, head_bytes)
        is_valid = is_valid_start[block_start : block_start + len(minimizers)]
        is_boundary = (minimizers[1:] != minimizers[:-1]) | (
            is_valid[1:] != is_valid[:-1]
        )
        boundaries = np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))
        valid_runs = np.flatnonzero(is_valid[boundaries[:-1]])
        starts = boundaries[valid_runs]
        doc_indices = np.searchsorted(offsets, block_start + starts, "right") - 1
        heads = sliding_window_view(block, head_bytes)[minimizers[starts]]
        yield (
            to_binary_array(heads.ravel(), np.arange(len(valid_runs) + 1) * head_bytes),
            doc_indices,
            (block_start + starts - offsets[doc_indices]).astype(np.int32),
            (boundaries[valid_runs + 1] - starts).astype(np.int32),
        )


def sample_suffixes(texts: DataFrame, min_bytes: int, head_bytes: int) -> DataFrame:
    """Sample each text's suffixes at its minimizers. Every window belongs to exactly one row."""

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            runs = iter_window_runs(
                *flatten_bytes(chunk["text"]), min_bytes, head_bytes
            )
            for heads, doc_indices, starts, window_counts in runs:
                columns = [
                    heads,
                    chunk["doc_id"].take(doc_indices),
                    starts,
                    window_counts,
                ]
                yield pa.record_batch(columns, ["head", *_POSITION_COLUMNS])

    return texts.select("doc_id", "text").mapInArrow(sample_partition, _SUFFIXES_SCHEMA)


def group_runs_by_document(runs: DataFrame, output_column: str) -> DataFrame:
    """Collect each document's runs into an array, whose size is bounded by the text length."""
    run = F.struct(*runs.drop("doc_id").columns)
    return (
        runs.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(run).alias(output_column))
    )


class SuffixIndex:
    """Context manager for the index in `folder`. An existing index keeps its saved parameters.

    `shards` is the number of tasks that scan a level, so choose it for the final index size. A
    batch is committed once its manifest is written, and can be retried after an interruption.
    Nothing is deleted: folders not referenced by the latest manifest are no longer in use.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        shards: int,
        min_bytes: int = 100,
        head_bytes: int = HEAD_BYTES,
    ):
        if not 8 <= head_bytes <= min_bytes:
            raise ValueError("A head must have between 8 and min_bytes bytes")
        self._spark = spark
        self._files = HadoopFileSystem(spark, folder)
        self._folder = self._files.qualified(folder)
        self._tables: set[str] = set()
        manifest_path = self._files.last_match(f"{self._folder}/manifest-*.json")
        parameters = {
            "shards": shards,
            "min_bytes": min_bytes,
            "head_bytes": head_bytes,
        }
        empty_state = {**parameters, "levels": [], "matches": []}
        self._state = (
            json.loads(self._files.read(manifest_path))
            if manifest_path
            else empty_state
        )

    def __enter__(self) -> "SuffixIndex":
        return self

    def __exit__(self, *_: object) -> None:
        """Drop the level tables from the catalog. They are external, so their files are kept."""
        while self._tables:
            self._spark.sql(f"DROP TABLE IF EXISTS {self._tables.pop()}")

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest first."""
        return [num_batches for _, num_batches in self._state["levels"]]

    def _level(self, name: str) -> DataFrame:
        if name not in self._tables:
            location = f"{self._folder}/{name}".replace("'", "\\'")
            self._spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({_SUFFIXES_SCHEMA}, occurrences bigint) USING parquet"
                f" CLUSTERED BY (head) SORTED BY (head) INTO {self._state['shards']} BUCKETS"
                f" LOCATION '{location}'"
            )
            self._tables.add(name)
        return self._spark.table(name)

    def _write_level(self, entries: DataFrame) -> str:
        """Write one file per shard. `entries` must already be partitioned and sorted by head."""
        name = f"suffixes_{uuid.uuid4().hex}"
        shards = self._state["shards"]
        self._tables.add(name)
        writer = entries.write.bucketBy(shards, "head").sortBy("head")
        writer = writer.option("parquet.enable.dictionary", False)
        writer.saveAsTable(name, format="parquet", path=f"{self._folder}/{name}")
        return name

    def _merged_levels(self) -> list[tuple[str, int]]:
        levels = list(self._state["levels"])
        while len(levels) > 1 and levels[-1][1] == levels[-2][1]:
            (older, num_batches), (newer, _) = levels[-2:]
            older_df = self._level(older).alias("a")
            newer_df = self._level(newer).alias("b")
            merged = older_df.join(newer_df.hint("merge"), "head", "full").selectExpr(
                "head",
                *(
                    f"coalesce(a.{column}, b.{column}) AS {column}"
                    for column in _POSITION_COLUMNS
                ),
                "zeroifnull(a.occurrences) + zeroifnull(b.occurrences) AS occurrences",
            )
            levels[-2:] = [(self._write_level(merged), 2 * num_batches)]
        return levels

    def add(self, texts: DataFrame) -> None:
        """Index a batch of new documents from `tables.prepare_corpus` and record its matches.

        Equal-sized levels are merged before indexing, so the last batch does not trigger a merge
        whose output would never be read.
        """
        state = self._state
        conf = _SETTINGS | {"spark.sql.shuffle.partitions": str(state["shards"])}
        with settings(self._spark, conf), scratch_folder(self._spark) as scratch:
            levels = self._merged_levels()
            suffixes = sample_suffixes(texts, state["min_bytes"], state["head_bytes"])
            suffixes = stored(suffixes, scratch)
            # The position is only used for unique heads; duplicate heads are already matches.
            position = [F.min(column).alias(column) for column in _POSITION_COLUMNS]
            entries = suffixes.groupBy("head").agg(
                *position, F.count("*").alias("occurrences")
            )
            name = self._write_level(entries.sortWithinPartitions("head"))
            suffix_array = self._level(name)

            head_hash = F.xxhash64("head").alias("head_hash")
            heads = suffix_array.select("head").hint("merge")
            level_hits = [
                self._level(level).join(heads, "head", "left_semi")
                for level, _ in levels
            ]
            hits = [suffix_array.filter("occurrences > 1"), *level_hits]
            hits = union_all(
                df.select(head_hash, *_POSITION_COLUMNS, "occurrences") for df in hits
            )
            hits = stored(hits, scratch)
            batch_matches = semi_join(
                suffixes.select(head_hash, *_POSITION_COLUMNS), hits, "head_hash"
            )
            matches_dir = f"matches_{uuid.uuid4().hex}"
            previously_unique = hits.filter("occurrences = 1").drop("occurrences")
            batch_matches.union(previously_unique).write.parquet(
                f"{self._folder}/{matches_dir}"
            )

        state = state | {
            "levels": [*levels, (name, 1)],
            "matches": [*state["matches"], matches_dir],
        }
        manifest_path = f"{self._folder}/manifest-{len(state['matches']):09}.json"
        self._files.create(manifest_path, json.dumps(state))
        self._state = state

    def matches(self, since_batch: int = 0) -> DataFrame:
        """Return each `doc_id` with its `matched` runs of candidate duplicate windows.

        Windows outside these runs are unique. `since_batch` (zero-based) limits the result to
        matches involving that batch or later ones.
        """

        def read_matches(names: list[str]) -> DataFrame:
            paths = [f"{self._folder}/{name}" for name in names]
            return self._spark.read.schema(_MATCHES_SCHEMA).parquet(*paths)

        runs = read_matches(self._state["matches"])
        if since_batch:
            recent = (
                read_matches(self._state["matches"][since_batch:])
                .select("head_hash")
                .distinct()
            )
            runs = semi_join(runs, recent, "head_hash")
        return group_runs_by_document(runs, "matched")
