"""Helpers for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_data_folder

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Ünï çödé 🙂 ΣΑΣ İ",
    "a\x0bb\x0cc\rd\x1ce\0f",
    "<|endoftext|>",
]

# Column names that the operators use internally.
COLLIDING_COLUMNS = "key count score bucket start head kept runs words hashes size weight is_kept".split()


def generate_text(seed: object, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocab_size):x}" for _ in range(num_words))


def with_colliding_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("clash") for name in (*COLLIDING_COLUMNS, *extra_cols)}
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with IDs 0, 1, ... and extra columns with colliding names.

    For non-empty input, three copies of the first row are added: an exact duplicate, one with null
    text and one with a null ID. None of these should affect the results.
    """
    rows = list(enumerate(texts))
    rows += [rows[0], (0, None), (None, rows[0][1])] if rows else []
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return with_colliding_columns(spark.createDataFrame(table))


def read_shared_rows(table: str, scale_factor: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{get_data_folder(scale_factor)}/{table}.parquet").to_pylist()


def read_document_texts(scale_factor: str = "sf0.01") -> dict[int, str]:
    return dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in read_shared_rows("documents", scale_factor)
        )
    )
