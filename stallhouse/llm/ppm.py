"""Prediction by partial matching over bytes, with method C escapes and exclusion (Moffat, 1990).

A byte is coded in the longest context in which it was observed. A context with T occurrences of D
distinct bytes assigns probability c / (T + D) to a byte with count c. The remaining mass is the
probability of escaping to the next shorter context. After an escape, bytes observed in the longer
context are excluded. Escaping the empty context gives a uniform distribution over remaining bytes.

The trie is stored as a table. Each node is an integer whose bytes are a 1 followed by the node's
path, so its parent is `node >> 8`. A shorter context contains every byte observed in a longer one,
so exclusion only rescales it by a factor that depends on the longer context. That factor is
included in the escape probability.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse.llm.batches import sliding_uint64, flatten_bytes
from stallhouse.llm.counting import MAX_COMMON_KEYS, sum_by_document, count_keys
from stallhouse.llm.tables import prepare_corpus, stored
from stallhouse.llm.unigram import split_words
from stallhouse.operators.joins import lookup_join
from stallhouse.session import scratch_folder

ALPHABET_SIZE = 256

# Sentinel bytes that never occur in UTF-8: start-of-text padding and the end-of-text symbol.
START, END = 0xFF, 0xFE


@dataclass(frozen=True)
class Model:
    """A trained PPM trie. Both tables can be saved and reloaded without conversion."""

    order: int
    normalized: bool
    symbols: DataFrame  # node, depth, count, log_p: log probability of the last byte in its context
    escapes: DataFrame  # node, log_p: log escape probability of the context, adjusted for exclusion


def _extract_trie_paths(
    texts: pa.Array, order: int, normalized: bool
) -> tuple[pa.Array, np.ndarray]:
    """Return the deepest trie node for each byte and end symbol, and the node count per text."""
    if normalized:
        texts = pc.binary_join(split_words(texts), " ")
    data, offsets = flatten_bytes(texts)
    separator = np.array([END] + [START] * order, np.uint8)
    padded = np.insert(
        data, np.repeat(offsets, order + 1), np.tile(separator, len(offsets))
    )[1:]
    nodes = sliding_uint64(padded, ">")[: len(padded) - order] >> np.uint64(
        8 * (7 - order)
    )
    ends = offsets[1:] + (order + 1) * np.arange(len(texts))
    nodes = np.delete(nodes, (ends[:, None] + np.arange(1, order + 1)).ravel())
    return pa.array(nodes.view(np.int64) | 1 << 8 * (order + 1)), np.diff(offsets) + 1


def _suffix_node_sql(node: str, depth: int | str) -> str:
    """Build a SQL expression for the node whose path is the last `depth` bytes of `node`."""
    leading_bit = f"shiftleft(1L, 8 * ({depth}))"
    return f"({node} & ({leading_bit} - 1) | {leading_bit})"


def train(documents: DataFrame, order: int = 5, normalized: bool = False) -> Model:
    """Train a PPM model by counting every byte in its contexts of up to `order` bytes.

    A `normalized` model splits text into words, lowercases A-Z and puts a space after each word.
    Rows are handled as in `tables.prepare_corpus`. Empty input gives a uniform model over bytes.
    """
    if not 0 <= order <= 6:
        raise ValueError(
            "The order must be between 0 and 6, for a path to fit in 64 bits"
        )
    extract_keys = partial(_extract_trie_paths, order=order, normalized=normalized)
    suffixes_sql = ", ".join(
        f"{d}, {_suffix_node_sql('key', d)}" for d in range(1, order + 2)
    )
    with scratch_folder(documents.sparkSession) as scratch:
        counts = stored(
            count_keys(prepare_corpus(documents), extract_keys, "bigint")
            .selectExpr(f"stack({order + 1}, {suffixes_sql}) AS (depth, node)", "count")
            .groupBy("node", "depth")
            .agg(F.sum("count").alias("count")),
            scratch,
        ).withColumn("context", F.shiftright("node", 8))
        children = counts.withColumn(
            "shorter", F.expr(_suffix_node_sql("node", "depth - 1"))
        )
        contexts = stored(
            lookup_join(
                children,
                counts.selectExpr("node AS shorter", "count AS there"),
                "shorter",
            )
            .groupBy("context", F.shiftright("shorter", 8).alias("fallback"))
            .agg(
                F.count("*").alias("kinds"),
                F.sum(F.col("count") + 1).alias("mass"),
                F.sum("there").alias("excluded"),
            ),
            scratch,
        )
        symbols = lookup_join(
            counts, contexts.select("context", "mass"), "context"
        ).selectExpr("node", "depth", "count", "log10(count / mass) AS log_p")
        fallbacks = contexts.selectExpr("context AS fallback", "mass AS whole")
        exclusion_factor = f"coalesce(whole / (whole - excluded), {ALPHABET_SIZE} / ({ALPHABET_SIZE} - kinds))"
        escapes = lookup_join(contexts, fallbacks, "fallback").selectExpr(
            "context AS node", f"log10(kinds / mass * {exclusion_factor}) AS log_p"
        )
        return Model(order, normalized, stored(symbols), stored(escapes))


def _score_with_escapes(keys: DataFrame, model: Model) -> DataFrame:
    """Score each `key` by escaping to shorter contexts until one contains its last byte."""
    nodes = [_suffix_node_sql("key", depth) for depth in range(model.order + 1, 0, -1)]
    backoff_path = ", ".join(f"{node}, -shiftright({node}, 8)" for node in nodes)
    lower_order = model.symbols.filter(F.col("depth") <= model.order).select(
        "node", "log_p"
    )
    log_probs = lower_order.union(model.escapes.selectExpr("-node", "log_p"))
    backoff_steps = keys.selectExpr(
        "key", f"posexplode(array({backoff_path})) AS (turn, node)"
    )
    step_cols = [
        F.expr(f"max(if(turn = {n}, log_p, NULL)) AS t{n}")
        for n in range(2 * len(nodes))
    ]
    score = F.lit(-math.log10(ALPHABET_SIZE))
    for step in reversed(range(0, len(step_cols), 2)):
        score = F.coalesce(f"t{step}", F.zeroifnull(f"t{step + 1}") + score)
    pivoted = (
        lookup_join(backoff_steps, log_probs, "node").groupBy("key").agg(*step_cols)
    )
    return pivoted.select("key", score.alias("score"))


def score_documents(
    documents: DataFrame, model: Model, max_common_keys: int = MAX_COMMON_KEYS
) -> DataFrame:
    """Return `doc_id`, `score` (log10 probability) and `bits_per_byte` for each document.

    The end-of-text symbol is scored and counts as a byte; a null or empty text has only that
    symbol. Long texts are not truncated. Ids and other columns are handled as in
    `tables.prepare_corpus`. Empty input produces empty output.
    """
    highest_order = model.symbols.filter(F.col("depth") == model.order + 1)
    key_scores = highest_order.selectExpr(
        "node AS key", "count", "log_p AS score", "1D AS symbols"
    )
    extract_keys = partial(
        _extract_trie_paths, order=model.order, normalized=model.normalized
    )
    with scratch_folder(documents.sparkSession) as scratch:

        def add_scores(df: DataFrame) -> DataFrame:
            df = stored(
                lookup_join(df, key_scores.select("key", "score"), "key"), scratch
            )
            unmatched = df.filter("score IS NULL").drop("score")
            escaped = lookup_join(
                unmatched,
                _score_with_escapes(unmatched.select("key").distinct(), model),
                "key",
            )
            matched = df.filter("score IS NOT NULL")
            return matched.unionByName(escaped).withColumn("symbols", F.lit(1.0))

        totals = sum_by_document(
            prepare_corpus(documents),
            extract_keys,
            key_scores,
            add_scores,
            max_common_keys,
        )
    return totals.selectExpr(
        "doc_id", "score", "-score * log2(10) / symbols AS bits_per_byte"
    )
