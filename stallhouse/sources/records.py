"""Split CSV files of any size into records in parallel, with support for multiline fields.

Spark's CSV reader processes a multiline file in a single task. Lines, however, can be read from any
offset, and each line starts either inside or outside a quoted field. Each file split is first
summarized for both initial quote states, and the summaries are chained to resolve the actual state.
Tasks then merge their lines locally. Only lines of records that cross a split boundary are shuffled.

A quote opens a field only at its start and closes it only at its end. If EOF or a misplaced quote
comes before the closing quote, the lines are treated as unquoted: each becomes a separate record,
and the one with the stray quote is malformed. None of these rules depends on a size limit.
"""

import sys
from collections.abc import Iterator, Sequence
from datetime import date
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallhouse.functions.csv import BREAKS, CLOSES, OPENS, quote_state_flags
from stallhouse.sources.schemas import FEEDS

# Broadcast split offsets for up to this many splits (250 TB at the default split size).
MAX_BROADCAST_SPLITS = 2_000_000

_RECORD_IDS_PER_DAY = 10**14
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_SPLIT_KEY = ["source_file", "block"]
_RECORD_COLUMNS = ["source_file", "record_no", "position"]

# Line numbers are 1-based within the split. Arrays are indexed by the initial quote state:
# 0 for outside a quoted field, 1 for inside.
_SPLIT_SUMMARY_SCHEMA = """source_file string, block bigint, arrival bigint, lines bigint, first_end bigint,
    first_closes boolean, ends_inside array<boolean>, last_opening array<bigint>"""
_SPLIT_OFFSET_FIELDS = """block arrival lines to_record_no to_position
    head_end head_record tail_start tail_record"""
_SPLIT_OFFSET_SCHEMA = pa.schema(
    {"source_file": pa.string()}
    | dict.fromkeys(_SPLIT_OFFSET_FIELDS.split(), pa.int64())
)

# Starting line number of the cross-split record that a line belongs to, or null if there is none.
_CROSS_SPLIT_RECORD_SQL = """CASE WHEN record_no <= head_end THEN head_record
    WHEN record_no >= tail_start THEN tail_record END"""

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _track_quote_state(
    flags: np.ndarray, starts_in_quotes: bool
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Track the quote state across consecutive lines.

    Return a mask of the lines that continue a quoted field, the indices of the lines that open one,
    and whether the last line ends inside quotes.
    """
    opens, closes, breaks = ((flags & bit) > 0 for bit in (OPENS, CLOSES, BREAKS))
    # Each line either sets the state unconditionally, toggles it or leaves it unchanged.
    sets_state = np.concatenate([[True], breaks | (opens != closes)])
    toggle_counts = np.concatenate([[0], np.cumsum(opens & closes)])
    last_set_index = np.maximum.accumulate(
        np.where(sets_state, np.arange(len(sets_state)), 0)
    )
    in_quotes = np.concatenate([[starts_in_quotes], opens])[last_set_index] ^ (
        (toggle_counts - toggle_counts[last_set_index]) % 2 == 1
    )
    is_continuation = in_quotes[:-1] & ~breaks
    return (
        is_continuation,
        np.flatnonzero(opens & ~is_continuation),
        bool(in_quotes[-1]),
    )


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_boundary = pc.or_(
            *(pc.not_equal(batch[name][1:], batch[name][:-1]) for name in _SPLIT_KEY)
        )
        for start, stop in pairwise(
            [0, *(np.flatnonzero(is_boundary) + 1), len(batch)]
        ):
            yield batch[start:stop]


def _summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, split_batches in groupby(
        _slice_batches_by_split(batches), lambda batch: batch.select(_SPLIT_KEY)[:1]
    ):
        line_count = 0
        first_end = None
        first_closes = None
        in_quotes = [False, True]
        last_opening = [None, None]
        for batch in split_batches:
            if not line_count:
                first_line = batch.drop_columns("effects")[:1].to_pydict()
            flags = batch["effects"].to_numpy()
            end_indices = np.flatnonzero(flags & (CLOSES | BREAKS))
            if first_end is None and len(end_indices):
                first_end = line_count + end_indices[0] + 1
                first_closes = bool(flags[end_indices[0]] & CLOSES)
            for initial_state in (0, 1):
                _, open_indices, in_quotes[initial_state] = _track_quote_state(
                    flags, in_quotes[initial_state]
                )
                if len(open_indices):
                    last_opening[initial_state] = line_count + open_indices[-1] + 1
            line_count += len(batch)
        summary = {
            "lines": [line_count],
            "first_end": pa.array([first_end], pa.int64()),
            "first_closes": pa.array([first_closes], pa.bool_()),
            "ends_inside": [in_quotes],
            "last_opening": pa.array([last_opening], pa.list_(pa.int64())),
        }
        yield pa.record_batch(first_line | summary)


def _chain_split_summaries(summaries: list[dict], file_line_offset: int) -> list[dict]:
    """Compute line offsets for one file's splits and find quoted spans that cross their boundaries.

    Lines up to `head_end` and from `tail_start` onward belong to such spans. `head_record` and
    `tail_record` are the spans' starting line numbers, and are omitted for spans that never close.
    """
    splits, line_offset, open_span_splits = [], 0, []
    for summary in summaries:
        record_no_offset = line_offset + 1 - summary["arrival"]
        starts_in_quotes = bool(open_span_splits)
        split = summary | {
            "to_record_no": record_no_offset,
            "to_position": record_no_offset + file_line_offset,
        }
        if open_span_splits and summary["first_end"] is None:
            split["head_end"] = line_offset + summary["lines"]
            open_span_splits.append(split)
        elif open_span_splits:
            split["head_end"] = (
                line_offset + summary["first_end"] - (not summary["first_closes"])
            )
            if summary["first_closes"]:
                opening_split, *continuation_splits = *open_span_splits, split
                opening_split["tail_record"] = opening_split["tail_start"]
                for continuation_split in continuation_splits:
                    continuation_split["head_record"] = opening_split["tail_start"]
            open_span_splits = []
        if summary["ends_inside"][starts_in_quotes] and not open_span_splits:
            split["tail_start"], open_span_splits = line_offset + summary[
                "last_opening"
            ][starts_in_quotes], [split]
        splits.append(split)
        line_offset += summary["lines"]
    return splits


def _compute_split_offsets(lines_df: DataFrame) -> list[dict]:
    """Summarize all splits and chain the summaries on the driver.

    This collects one small row per split, comparable in size to Spark's own list of file splits.
    """
    summaries = (
        lines_df.drop("line")
        .mapInArrow(_summarize_splits, _SPLIT_SUMMARY_SCHEMA)
        .toArrow()
    )
    sorted_summaries = summaries.sort_by(
        [(name, "ascending") for name in _SPLIT_KEY]
    ).to_pylist()
    splits, file_line_offset = [], 0
    for _, file_summaries in groupby(sorted_summaries, itemgetter("source_file")):
        file_splits = _chain_split_summaries(list(file_summaries), file_line_offset)
        file_line_offset += sum(split["lines"] for split in file_splits)
        splits += file_splits
    return splits


def _merge_span_lines(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Merge the lines of each quoted span that closes within the batch into a single row."""
    flags = batch["effects"].to_numpy()
    is_continuation, _, _ = _track_quote_state(flags, False)
    if not is_continuation.any():
        return batch
    span_ids = np.cumsum(~is_continuation)
    record_starts = np.flatnonzero(
        ~is_continuation
        | ~np.isin(span_ids, span_ids[is_continuation & (flags & CLOSES > 0)])
    )
    grouped_lines = pa.ListArray.from_arrays(
        pa.array([*record_starts, len(batch)], pa.int32()), batch["line"]
    )
    first_rows = batch.drop_columns("line").take(record_starts)
    return first_rows.append_column("line", pc.binary_join(grouped_lines, "\n"))


def _merge_multiline_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pending_batches = []
    for batch in batches:
        _, open_indices, ends_in_quotes = _track_quote_state(
            batch["effects"].to_numpy(), bool(pending_batches)
        )
        if ends_in_quotes and not len(open_indices):
            pending_batches.append(batch)
            continue
        pending_start = open_indices[-1] if ends_in_quotes else len(batch)
        yield _merge_span_lines(
            pa.concat_batches([*pending_batches, batch[:pending_start]])
        )
        pending_batches = [batch[pending_start:]] if ends_in_quotes else []


def _assemble_within_splits(numbered_lines_df: DataFrame) -> DataFrame:
    local_lines_df = numbered_lines_df.selectExpr(
        *_RECORD_COLUMNS,
        f"IF(record_no <= head_end OR record_no >= tail_start, {BREAKS}Y, effects) AS effects",
        f"IF({_CROSS_SPLIT_RECORD_SQL} IS NULL, line, '') AS line",
    )
    return local_lines_df.mapInArrow(
        _merge_multiline_records, local_lines_df.schema
    ).drop("effects")


def _assemble_across_splits(numbered_lines_df: DataFrame) -> DataFrame:
    sorted_lines = F.sort_array(F.collect_list(F.struct("record_no", "line")))
    return (
        numbered_lines_df.filter(f"{_CROSS_SPLIT_RECORD_SQL} IS NOT NULL")
        .groupBy("source_file", F.expr(f"{_CROSS_SPLIT_RECORD_SQL} AS record_no"))
        .agg(
            F.min("position").alias("position"),
            F.array_join(sorted_lines["line"], "\n").alias("line"),
        )
    )


def split_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return one row per CSV record: `source_file`, `record_no`, `position` and `record_text`.

    `record_no` is the record's starting line number within its file, and `position` is its line
    number across all files. Blank lines are skipped. The files are scanned once eagerly, and again
    when the result is evaluated. Both scans must use the same `spark.sql.files` settings.
    """
    # Pin this setting so that split sizes do not change with the executor count between scans.
    if spark.conf.get(_MIN_PARTITIONS_CONF, None) is None:
        spark.conf.set(_MIN_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    lines_df = spark.read.text(list(paths), lineSep="\n").selectExpr(
        "_metadata.file_path AS source_file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS arrival",
        f"{quote_state_flags('value')} AS effects",
        "value AS line",
    )
    splits = _compute_split_offsets(lines_df)
    offsets_df = spark.createDataFrame(
        pa.Table.from_pylist(splits, _SPLIT_OFFSET_SCHEMA)
    )
    offsets_df = offsets_df.withColumnRenamed("arrival", "first_arrival")
    if len(splits) <= MAX_BROADCAST_SPLITS:
        offsets_df = offsets_df.hint("broadcast")
    matches_first_scan_sql = "arrival - first_arrival BETWEEN 0 AND lines - 1"
    raise_error_sql = (
        "raise_error('Changed or split differently while being read: ' || source_file)"
    )
    numbered_lines_df = lines_df.join(offsets_df, _SPLIT_KEY, "left").selectExpr(
        "*",
        f"IF({matches_first_scan_sql}, arrival + to_record_no, {raise_error_sql}) AS record_no",
        "arrival + to_position AS position",
    )
    records_df = numbered_lines_df.select(*_RECORD_COLUMNS, "line")
    if any(split["last_opening"][0] for split in splits):
        records_df = _assemble_within_splits(numbered_lines_df)
    if any("tail_record" in split for split in splits):
        records_df = records_df.union(_assemble_across_splits(numbered_lines_df))
    record_text_sql = (
        r"IF(endswith(line, '\r'), left(line, length(line) - 1), line) AS record_text"
    )
    return records_df.filter(r"line NOT IN ('', '\r')").selectExpr(
        *_RECORD_COLUMNS, record_text_sql
    )


def read_delivery(spark: SparkSession, folder: str, batch_date: date) -> DataFrame:
    """Read the files of one landing batch into the `landing_records` schema.

    A file such as `orders.csv` or `orders_003.csv` maps to `raw_orders`. Record IDs are
    deterministic and increase by batch date, file name and position within the file.
    """
    base_record_id = (batch_date - date(1970, 1, 1)).days * _RECORD_IDS_PER_DAY
    file_stem = F.regexp_extract("source_file", r"([^/]*?)(_\d+)?(\.[^/]*)?\z", 1)
    records_df = split_records(spark, [folder]).withColumns(
        {
            "record_id": F.col("position") + base_record_id,
            "batch_date": F.lit(batch_date),
            "target_table": F.concat(F.lit("raw_"), file_stem),
        }
    )
    return records_df.select(*FEEDS["landing_records"])
