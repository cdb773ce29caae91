"""Select documents by importance resampling (Xie et al., "Data selection for language models").

Two generative models are fitted on hashed n-gram counts: one on the target documents and one on the
full raw corpus. A document's importance weight is its likelihood ratio under the two models. Adding
Gumbel noise to the log weights and taking the top k gives a weighted sample without replacement.
"""

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse.llm.batches import (
    WORD_CLASSES,
    mix_hash,
    iter_chunks,
    hash_shingles,
    hash_tokens,
)
from stallhouse.llm.tables import prepare_corpus, join_by_size, stored

BUCKETS = 1 << 18

# Treat each run of punctuation as a separate token.
_BYTE_CLASSES = WORD_CLASSES.copy()
_BYTE_CLASSES[list(string.punctuation.encode())] = 2

_REPEAT_TOKENS = 6
_REPEAT_BUCKET = 0
_PSEUDO_COUNT = 2.0
_HOLDOUT_MODULUS = 5
_HISTOGRAM_BINS = 4096


def hash_ngrams(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash bucket of every unigram and bigram (case-sensitive).

    A bag of n-grams cannot detect repetitive text, so each repeat of a six-token shingle within a
    document adds one extra feature in a reserved bucket.
    """
    tokens, token_counts = hash_tokens(texts, _BYTE_CLASSES)
    ngram_docs, hashes = zip(
        *(hash_shingles(tokens, token_counts, size) for size in (1, 2))
    )
    features = 1 + ((np.concatenate(hashes) >> 32) * (num_buckets - 1) >> 32).astype(
        np.int64
    )
    shingle_docs, keys = hash_shingles(tokens, token_counts, _REPEAT_TOKENS)
    doc_bits = len(texts).bit_length()
    keys = np.sort(mix_hash(keys) << doc_bits | shingle_docs.astype(np.uint64))
    repeat_docs = (keys[1:][keys[1:] == keys[:-1]] & (1 << doc_bits) - 1).astype(
        np.int64
    )
    features = np.concatenate([features, np.full(len(repeat_docs), _REPEAT_BUCKET)])
    return np.concatenate([*ngram_docs, repeat_docs]), features


def compute_log_ratios(texts: DataFrame, num_buckets: int = BUCKETS) -> np.ndarray:
    """Return each bucket's log probability ratio between `is_target` texts and all texts.

    The target model is smoothed towards the raw model, so rare n-grams have little effect and all
    ratios are 1 if there are no targets. Only two counts per bucket are collected to the driver.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, num_buckets), np.int64)
        for chunk in iter_chunks(batches):
            doc_indices, features = hash_ngrams(chunk["text"], num_buckets)
            is_target = np.asarray(chunk["is_target"])[doc_indices]
            np.add.at(counts.reshape(-1), features + num_buckets * is_target, 1)
        raw = counts.sum(axis=0)
        buckets = np.flatnonzero(raw)
        yield pa.record_batch(
            {"bucket": buckets, "target": counts[1, buckets], "raw": raw[buckets]}
        )

    schema = "bucket bigint, target bigint, raw bigint"
    partial_counts = texts.select("text", "is_target").mapInArrow(count_ngrams, schema)
    totals = partial_counts.groupBy("bucket").sum("target", "raw").toArrow()
    buckets, target, raw = (column.to_numpy() for column in totals.columns)
    expected = raw * (target.sum() / max(raw.sum(), 1))
    log_ratios = np.zeros(num_buckets)
    log_ratios[buckets] = np.log((target + _PSEUDO_COUNT) / (expected + _PSEUDO_COUNT))
    return log_ratios


def compute_log_weights(texts: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return each `doc_id` with its `log_weight`, the sum of the log ratios of its n-grams."""
    broadcast_ratios = texts.sparkSession.sparkContext.broadcast(log_ratios)

    def sum_log_ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            doc_indices, features = hash_ngrams(
                chunk["text"], len(broadcast_ratios.value)
            )
            log_weights = np.bincount(
                doc_indices, broadcast_ratios.value[features], len(chunk)
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "log_weight": log_weights}
            )

    return texts.select("doc_id", "text").mapInArrow(
        sum_log_ratios, "doc_id bigint, log_weight double"
    )


def _kth_largest(df: DataFrame, column: str, k: int) -> float:
    """Find the exact k-th largest value by iterative histogram refinement, avoiding a full sort."""
    value = F.col(column)
    aggregates = F.min(value), F.max(value), F.count("*")
    low, high, count = df.agg(*aggregates).first()
    if not 0 < k <= count:
        return math.inf if k <= 0 else -math.inf
    while low < high:
        bin_index = F.floor((value - low) / (high - low) * _HISTOGRAM_BINS)
        bins = (
            df.filter(value.between(low, high))
            .groupBy(bin_index)
            .agg(*aggregates)
            .collect()
        )
        for _, low, high, count in sorted(bins, reverse=True):
            if k <= count:
                break
            k -= count
    return low


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add `sample_key` (`log_weight` plus Gumbel noise) and `is_kept` (top `k`, including ties).

    The noise is derived from a hash of `doc_id` and `seed`, so task retries draw the same sample.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5
    ) / 2.0**52
    keyed = weights.withColumn(
        "sample_key", F.col("log_weight") - F.log(-F.log(uniform))
    )
    return keyed.withColumn(
        "is_kept", F.col("sample_key") >= _kth_largest(keyed, "sample_key", k)
    )


def importance_sample(
    documents: DataFrame,
    targets: DataFrame,
    k: int | None = None,
    recall: float = 0.995,
    num_buckets: int = BUCKETS,
    seed: int = 0,
) -> DataFrame:
    """Sample `k` documents, returning `doc_id`, `log_weight`, `sample_key` and `is_kept` for all.

    `targets` holds the `doc_id` of examples from the target distribution. A fifth of them are held
    out of the target model to calibrate the default `k`: the number of documents whose weight is
    at least 1, or at least the threshold that achieves `recall` on the holdout set.

    With no targets, all weights are 1 and all documents are kept by default. Null, duplicate and
    unknown target ids are ignored. Null and empty texts are weighted as one rare word, and long
    texts are not truncated. Ids and other columns are handled as in `tables.prepare_corpus`. Empty
    input returns an empty result.
    """
    texts = prepare_corpus(documents)
    targets = stored(targets.selectExpr("bigint(doc_id) AS doc_id").dropna().distinct())
    fold = F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(_HOLDOUT_MODULUS))
    train_targets = targets.filter(fold != 0).withColumn("is_target", F.lit(True))
    labelled = join_by_size(texts, train_targets, "doc_id").fillna({"is_target": False})
    weights = stored(
        compute_log_weights(texts, compute_log_ratios(labelled, num_buckets))
    )
    if k is None:
        holdout = stored(
            join_by_size(weights, targets.filter(fold == 0), "doc_id", "left_semi")
        )
        threshold = _kth_largest(
            holdout, "log_weight", math.ceil(recall * holdout.count())
        )
        k = weights.filter(F.col("log_weight") >= min(threshold, 0.0)).count()
    return gumbel_top_k(weights, k, seed)


def get_clean_doc_ids(labels: DataFrame) -> DataFrame:
    """Return the `doc_id` of documents labelled as high quality and not labelled as toxic."""
    return labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")
