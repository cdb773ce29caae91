"""Count the keys (words, byte strings) in a corpus and sum their values per document.

The key table grows with the corpus, so it stays distributed. Only a bounded number of the most
common keys is broadcast. This resolves most occurrences map-side and removes the skew from the
join that handles the remaining keys.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse.llm.batches import to_list_array, iter_chunks
from stallhouse.llm.tables import stored, sanitize_text
from stallhouse.session import scratch_folder

# Takes an array of texts and returns their keys, in order, and the key count of each text.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

MAX_COMMON_KEYS = 500_000
_MAX_COMMON_KEY_BYTES = 32
_CHUNK_BYTES = 1 << 20


def _sanitize_texts(texts: DataFrame) -> DataFrame:
    return texts.select("doc_id", sanitize_text("text").alias("text"))


def _value_counts(keys: pa.Array) -> list:
    """Return the distinct keys and their counts. Integers are faster to sort than to hash."""
    if pa.types.is_integer(keys.type):
        return list(np.unique(keys.to_numpy(), return_counts=True))
    return keys.value_counts().flatten()


def _lookup_row_indices(index: pd.Index, keys: pa.Array) -> np.ndarray:
    """Return each key's row index, or -1 if absent. Only distinct strings become Python objects."""
    if pa.types.is_integer(keys.type):
        return index.get_indexer(keys.to_numpy())
    encoded = keys.dictionary_encode()
    return index.get_indexer(np.asarray(encoded.dictionary))[encoded.indices.to_numpy()]


def count_keys(texts: DataFrame, splitter: Splitter, key_type: str) -> DataFrame:
    """Return each distinct `key` with its `count` across all texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, limit=3 * _CHUNK_BYTES):
            keys, _ = splitter(chunk["text"])
            yield pa.record_batch(_value_counts(keys), ["key", "count"])

    partial_df = (
        _sanitize_texts(texts)
        .drop("doc_id")
        .mapInArrow(count_partition, f"key {key_type}, count bigint")
    )
    return partial_df.groupBy("key").agg(F.sum("count").alias("count"))


def _get_most_common_keys(lookup_df: DataFrame, limit: int) -> pa.Table:
    """Return up to `limit` of the most common short keys, using a count histogram for the cutoff."""
    short_keys = lookup_df.filter(
        F.octet_length(F.col("key").cast("string")) <= _MAX_COMMON_KEY_BYTES
    )
    bucket = F.floor(F.log2("count") * 4)
    min_bucket, total_keys = float("inf"), 0
    for bucket_id, num_keys in sorted(
        short_keys.groupBy(bucket).count().collect(), reverse=True
    ):
        total_keys += num_keys
        if total_keys <= limit:
            min_bucket = bucket_id
    return short_keys.filter(bucket >= min_bucket).drop("count").toArrow()


def sum_by_document(
    texts: DataFrame,
    splitter: Splitter,
    lookup_df: DataFrame,
    add_values: Callable[[DataFrame], DataFrame],
    max_common_keys: int = MAX_COMMON_KEYS,
) -> DataFrame:
    """Sum each value column of `lookup_df` over the keys of each `doc_id`.

    `lookup_df` has `key`, `count` and the value columns. `add_values` adds those value columns to
    rows with a `key`, including keys missing from `lookup_df`. `max_common_keys` limits the
    broadcast size and does not affect the result.
    """
    spark = texts.sparkSession
    value_cols = [name for name in lookup_df.columns if name not in ("key", "count")]
    lookup_bc = spark.sparkContext.broadcast(
        _get_most_common_keys(lookup_df, max_common_keys)
    )

    def sum_common_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = None
        for chunk in iter_chunks(batches, limit=_CHUNK_BYTES):
            if index is None:
                index = pd.Index(lookup_bc.value["key"].to_numpy())
                values = {
                    name: np.append(lookup_bc.value[name].to_numpy(), 0.0)
                    for name in value_cols
                }
            keys, counts = splitter(chunk["text"])
            row_idx = _lookup_row_indices(index, keys)
            doc_idx, misses = np.repeat(np.arange(len(chunk)), counts), np.flatnonzero(
                row_idx < 0
            )
            sums = {
                name: np.bincount(doc_idx, values[name][row_idx], len(chunk))
                for name in value_cols
            }
            unmatched_keys = to_list_array(
                keys.take(misses), np.bincount(doc_idx[misses], minlength=len(chunk))
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], **sums, "others": unmatched_keys}
            )

    fields_ddl = ", ".join(f"{name} double" for name in value_cols)
    schema = (
        f"doc_id bigint, {fields_ddl}, others array<{dict(lookup_df.dtypes)['key']}>"
    )
    with scratch_folder(spark) as scratch:
        partial_df = stored(
            _sanitize_texts(texts).mapInArrow(sum_common_keys, schema), scratch
        )
        unmatched_df = add_values(
            partial_df.select("doc_id", F.explode("others").alias("key"))
        )
        combined_df = partial_df.drop("others").union(
            unmatched_df.select("doc_id", *value_cols)
        )
        return stored(
            combined_df.groupBy("doc_id").agg(
                *(F.sum(name).alias(name) for name in value_cols)
            )
        )
