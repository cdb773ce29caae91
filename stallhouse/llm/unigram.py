"""A word unigram model, used as a baseline for evaluating stronger language models."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse.llm.counting import MAX_COMMON_KEYS, sum_by_document, count_keys
from stallhouse.llm.tables import prepare_corpus, stored
from stallhouse.operators.joins import lookup_join
from stallhouse.session import scratch_folder


def split_words(texts: pa.Array) -> pa.ListArray:
    """Lowercase A-Z, split each text on ASCII whitespace, and append '' as the end token."""
    padded = pc.binary_join_element_wise(pc.ascii_lower(texts), "", " ")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = split_words(texts)
    return words.flatten(), words.value_lengths().to_numpy()


def unigram_scores(
    documents: DataFrame, train_df: DataFrame, max_common_keys: int = MAX_COMMON_KEYS
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens` and log10 `base_score` per document.

    Tokens are the words plus an end token. A token that occurs c times in `train_df`, with N total
    tokens and vocabulary size V, has probability (c + 0.5) / (N + 0.5 (V + 1)) and is known if
    c > 0. A null or empty text has only the end token, and every score is 0 if the training set is
    empty. Ids and other columns are handled as in `tables.prepare_corpus`.
    """
    with scratch_folder(documents.sparkSession) as scratch:
        counts = stored(
            count_keys(prepare_corpus(train_df), _tokenize, "string"), scratch
        )
        total_tokens, vocab_size = counts.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        count = F.zeroifnull("count")
        score_columns = {
            "n_tokens": F.lit(1.0),
            "n_known": (count > 0).cast("double"),
            "base_score": F.log10(
                (count + 0.5) / (total_tokens + 0.5 * (vocab_size + 1))
            ),
        }

        def score_tokens(df: DataFrame) -> DataFrame:
            return lookup_join(df, counts, "key").withColumns(score_columns)

        scores = counts.withColumns(score_columns)
        sums = sum_by_document(
            prepare_corpus(documents), _tokenize, scores, score_tokens, max_common_keys
        )
    return sums.selectExpr(
        "doc_id",
        "bigint(n_tokens) AS n_tokens",
        "bigint(n_known) AS n_known",
        f"bigint({total_tokens}) AS train_tokens",
        "base_score",
    )
