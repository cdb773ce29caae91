"""Exact deduplication of long byte substrings (Lee et al., "Deduplicating training data").

The suffix index identifies candidate segments that may contain a duplicate window. These segments
are read from the texts and compared byte for byte to find the first occurrence of each window. All
other windows in these segments are duplicates.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stallhouse.llm.batches import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    iter_chunks,
    ragged_indices,
    slice_batch,
)
from stallhouse.llm.suffix_index import (
    HEAD_BYTES,
    SuffixIndex,
    group_runs_by_document,
    iter_window_runs,
)
from stallhouse.llm.tables import prepare_corpus, join_by_size, stored
from stallhouse.operators.joins import union_all
from stallhouse.session import scratch_folder
from stallhouse.storage.files import TemporaryFolder

# Maximum distinct segments with the same head to compare in one task. Larger groups are split
# using longer heads. This limit does not affect the result.
MAX_GROUP_SEGMENTS = 512

_WINDOWS_PER_BATCH = 1 << 16
_RUNS_SCHEMA = "doc_id bigint, start int, windows int"
_CONSUMED_COLUMNS = ("text", "matched", "first")
_RESULT_SCHEMA = (
    "n_bytes bigint, spans array<struct<start: int, stop: int>>, kept binary"
)


def _get_first_occurrences(segments: DataFrame) -> DataFrame:
    """Return the first occurrence of each distinct `content`."""
    # Pack (doc_id, start) into one decimal to allow hash aggregation. A struct would need a sort.
    first_position = F.expr("min(doc_id + start * 1E-10BD) AS place")
    return (
        segments.groupBy("content", "head_hash")
        .agg(first_position)
        .withColumn("doc_id", F.expr("BIGINT(floor(place))"))
        .withColumn(
            "start",
            F.expr("INT(CAST(place - doc_id AS DECIMAL(10, 10)) * 10000000000BD)"),
        )
        .select("head_hash", "doc_id", "start", "content")
    )


def _extract_segments(
    texts: DataFrame, matches: DataFrame, min_bytes: int
) -> DataFrame:
    """Extract the `content` covered by each run of matched windows."""
    content_sql = f"substring(data, run.start + 1, run.windows + {min_bytes - 1})"
    segments_sql = (
        f"transform(matched, run -> struct(run.head_hash, run.start, {content_sql}))"
    )
    return (
        texts.selectExpr("doc_id", "binary(text) AS data")
        .join(matches, "doc_id")
        .selectExpr("doc_id", f"inline({segments_sql}) AS (head_hash, start, content)")
    )


def _find_first_windows_per_group(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Find runs of windows that are first occurrences among segments with the same head."""

    def find_first_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for groups in slice_batch(
                batch, batch["windows"].to_numpy(), _WINDOWS_PER_BATCH
            ):
                doc_ids, starts, contents = groups["stretches"].flatten().flatten()
                data, offsets = flatten_bytes(contents)
                segment_idx, positions = ragged_indices(
                    np.diff(offsets) - min_bytes + 1
                )
                windows = sliding_window_view(data, min_bytes)[
                    offsets[segment_idx] + positions
                ]
                windows = to_binary_array(
                    windows.ravel(), np.arange(len(positions) + 1) * min_bytes
                )
                # Dictionary codes are assigned in order of first occurrence.
                codes = windows.dictionary_encode().indices.to_numpy()
                is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
                boundaries = np.flatnonzero(
                    (positions == 0) | np.diff(is_first, prepend=False)
                )
                lengths = np.diff(boundaries, append=len(positions))[
                    is_first[boundaries]
                ]
                boundaries = boundaries[is_first[boundaries]]
                run_starts = (
                    starts.to_numpy()[segment_idx[boundaries]] + positions[boundaries]
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.take(segment_idx[boundaries]),
                        "start": run_starts.astype(np.int32),
                        "windows": lengths.astype(np.int32),
                    }
                )

    sorted_segments = F.sort_array(
        F.collect_list(F.struct("doc_id", "start", "content"))
    )
    window_count = F.sum(F.length("content") - min_bytes + 1)
    groups = segments.repartition("head_hash").groupBy("head_hash")
    groups = groups.agg(
        sorted_segments.alias("stretches"), window_count.alias("windows")
    )
    return groups.mapInArrow(find_first_runs, _RUNS_SCHEMA)


def _regroup_segments(
    segments: DataFrame, min_bytes: int, head_bytes: int
) -> DataFrame:
    """Split segments wherever the window head changes. Identical windows still share a head."""

    def split_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "content"):
            data, offsets = flatten_bytes(chunk["content"])
            for heads, segment_idx, starts, window_counts in iter_window_runs(
                data, offsets, min_bytes, head_bytes
            ):
                lengths = window_counts + min_bytes - 1
                run_idx, positions = ragged_indices(lengths)
                contents = data[(offsets[segment_idx] + starts)[run_idx] + positions]
                yield pa.record_batch(
                    {
                        "head": heads,
                        "doc_id": chunk["doc_id"].take(segment_idx),
                        "start": chunk["start"].to_numpy()[segment_idx] + starts,
                        "content": to_binary_array(
                            contents, lengths_to_offsets(lengths)
                        ),
                    }
                )

    subsegments = segments.mapInArrow(
        split_segments, "head binary, doc_id bigint, start int, content binary"
    )
    return subsegments.select(
        F.xxhash64("head").alias("head_hash"), "doc_id", "start", "content"
    )


def _find_first_windows(
    segments: DataFrame, min_bytes: int, group_stretches: int, scratch: TemporaryFolder
) -> DataFrame:
    """Find runs of windows that have no earlier occurrence.

    A common phrase creates a hot key with many otherwise unrelated segments. Regrouping by a longer
    head reduces the skew at the cost of a few rows per segment. This repeats until no hot keys
    remain or the head spans the whole window.
    """
    unique_segments = stored(_get_first_occurrences(segments), scratch)
    small_groups, slack = [], min_bytes // 3
    while True:
        group_sizes = unique_segments.groupBy("head_hash").count()
        hot_keys = stored(
            group_sizes.filter(F.col("count") > group_stretches).drop("count"), scratch
        )
        if hot_keys.isEmpty():
            break
        small_groups.append(
            join_by_size(unique_segments, hot_keys, "head_hash", "left_anti")
        )
        skewed = join_by_size(unique_segments, hot_keys, "head_hash", "left_semi")
        unique_segments = stored(
            _get_first_occurrences(
                _regroup_segments(skewed, min_bytes, min_bytes - slack)
            ),
            scratch,
        )
        if not slack:
            break
        slack //= 4
    return _find_first_windows_per_group(
        union_all([*small_groups, unique_segments]), min_bytes
    )


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking positions covered by at least one range."""
    depth = np.zeros(size + 1, np.int32)
    np.add.at(depth, starts, np.int32(1))
    np.add.at(depth, stops, np.int32(-1))
    return np.cumsum(depth[:-1], dtype=np.int32) > 0


def _remove_batch_repeats(
    batch: pa.RecordBatch, min_bytes: int, whole_characters: bool
) -> pa.RecordBatch:
    data, offsets = flatten_bytes(batch["text"])

    def mark_window_starts(runs: pa.ListArray) -> np.ndarray:
        row_idx, _ = ragged_indices(pc.list_value_length(runs).fill_null(0).to_numpy())
        starts = offsets[row_idx] + runs.flatten().field("start").to_numpy()
        return _coverage_mask(
            starts, starts + runs.flatten().field("windows").to_numpy(), len(data)
        )

    is_duplicate = mark_window_starts(batch["matched"]) & ~mark_window_starts(
        batch["first"]
    )
    boundaries = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
    is_removed = _coverage_mask(
        boundaries[::2], boundaries[1::2] + min_bytes - 1, len(data)
    )
    if whole_characters:
        continuation_idx = np.flatnonzero((data[1:] & 0xC0) == 0x80) + 1
        for _ in range(3):
            split_idx = continuation_idx[
                is_removed[continuation_idx] != is_removed[continuation_idx - 1]
            ]
            is_removed[split_idx] = is_removed[split_idx - 1] = False

    boundaries = np.union1d(np.flatnonzero(np.diff(is_removed)) + 1, offsets)
    span_idx = np.flatnonzero(is_removed[boundaries[:-1]])
    row_idx = np.searchsorted(offsets, boundaries[span_idx], "right") - 1
    starts, stops = (
        (boundaries[idx] - offsets[row_idx]).astype(np.int32)
        for idx in (span_idx, span_idx + 1)
    )
    removed_counts = np.bincount(row_idx, stops - starts, len(batch)).astype(np.int64)
    ranges = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    return pa.record_batch(
        {
            **{
                name: batch[name]
                for name in batch.schema.names
                if name not in _CONSUMED_COLUMNS
            },
            "n_bytes": np.diff(offsets),
            "spans": to_list_array(ranges, np.bincount(row_idx, minlength=len(batch))),
            "kept": to_binary_array(
                data[~is_removed], offsets - lengths_to_offsets(removed_counts)
            ),
        }
    )


def remove_matched_repeats(
    texts: DataFrame,
    matches: DataFrame,
    min_bytes: int = 100,
    whole_characters: bool = False,
    group_stretches: int = MAX_GROUP_SEGMENTS,
) -> DataFrame:
    """Deduplicate indexed texts using the index's `matches`; see `deduplicate_substrings`.

    Given only the matches since a batch, the results are complete for that batch and later ones.
    """

    def remove_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _remove_batch_repeats(chunk, min_bytes, whole_characters)
            for chunk in iter_chunks(batches)
        )

    with scratch_folder(texts.sparkSession) as scratch:
        segments = _extract_segments(texts, matches, min_bytes)
        first_runs = stored(
            _find_first_windows(segments, min_bytes, group_stretches, scratch)
        )
    first_runs = group_runs_by_document(first_runs, "first")
    joined = texts.join(matches, "doc_id", "left").join(first_runs, "doc_id", "left")
    fields = (
        texts.drop("text").schema.fields + StructType.fromDDL(_RESULT_SCHEMA).fields
    )
    return joined.mapInArrow(remove_repeats, StructType(fields))


def deduplicate_substrings(
    documents: DataFrame,
    min_bytes: int = 100,
    batches: int = 3,
    whole_characters: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Remove duplicate substrings of at least `min_bytes` bytes from the documents.

    Returns `doc_id`, `n_bytes`, the removed byte `spans` and the `kept` bytes for each document.

    A byte is removed if it is covered by a window of `min_bytes` that also occurs earlier: in a
    document with a lower id, or at a lower offset in the same document. Windows are matched against
    the original input, may overlap and never cross documents. With `whole_characters`, partially
    covered characters are retained, so the output is valid UTF-8.

    Documents are added to a temporary index in `batches` batches, which bounds the largest shuffle
    without affecting the result. For incremental indexing, use `SuffixIndex` and
    `remove_matched_repeats` directly.

    Nothing is removed from null or short texts, and long texts are not truncated. Null ids,
    duplicate ids and other columns are handled as in `tables.prepare_corpus`, but columns in
    `carry` pass through. Empty input produces empty output.
    """
    spark = documents.sparkSession
    texts = prepare_corpus(documents, *carry)
    num_shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with (
        scratch_folder(spark) as scratch,
        SuffixIndex(
            spark, scratch.path, num_shards, min_bytes, min(HEAD_BYTES, min_bytes)
        ) as index,
    ):
        for batch_id in range(batches):
            index.add(
                texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch_id)
            )
        matches = stored(index.matches())
    return remove_matched_repeats(texts, matches, min_bytes, whole_characters)
