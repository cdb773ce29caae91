"""Prepare raw documents for training: quality filter, deduplicate, decontaminate and tokenize.

    spark-submit --py-files stallhouse.zip corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER

Every stage takes a session, the previous stage's output, and the directory containing
`labels.parquet` and `benchmark.parquet`. All but the last return `DOCUMENT_COLUMNS`.

Every stage drops rows with a null `doc_id` and deduplicates on `doc_id`, keeping the maximum text.
Null text is treated as empty, other nulls pass through and extra columns are dropped.
Text is never truncated, and empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallhouse.llm import bpe
from stallhouse.llm.decontamination import find_benchmark_matches
from stallhouse.llm.near_duplicates import cluster_near_duplicates
from stallhouse.llm.queries import RANKS_FILE
from stallhouse.llm.repeats import deduplicate_substrings
from stallhouse.llm.resampling import get_clean_doc_ids, importance_sample
from stallhouse.llm.tables import join_by_size, deduplicate_by_key, read_table, stored
from stallhouse.session import Iterates, build_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_key(docs, *DOCUMENT_COLUMNS)


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return join_by_size(
        _deduplicate_documents(docs),
        stored(rejected.select("doc_id")),
        "doc_id",
        "left_anti",
    )


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, with those labelled clean as the target."""
    sample = importance_sample(
        docs, get_clean_doc_ids(read_table(spark, sf_dir, "labels"))
    )
    return _exclude_rejected(docs, sample.filter("NOT is_kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return _exclude_rejected(docs, cluster_near_duplicates(docs).filter("NOT is_kept"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes, and drop documents this leaves empty."""
    return (
        deduplicate_substrings(docs, whole_characters=True, carry=["lang", "source"])
        .filter("length(kept) > 0 OR n_bytes = 0")
        .withColumn("text", F.col("kept").cast("string"))
        .withColumn("n_chars", F.length("text").cast("bigint"))
        .select(DOCUMENT_COLUMNS)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return _exclude_rejected(
        docs, find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token `ids`; `is_lossless` flags whether they decode to its text."""
    vocabulary = bpe.Vocabulary.from_ranks(RANKS_FILE)
    hashed_docs = _deduplicate_documents(docs).withColumn(
        "digest", F.expr("sha2(coalesce(text, ''), 256)")
    )
    # Materialize before decoding: chaining would keep two Python workers per core alive, even in later jobs.
    encoded = stored(bpe.encode(hashed_docs, vocabulary, offsets=False).drop("text"))
    return bpe.decode(encoded, vocabulary).selectExpr(
        *(name for name in DOCUMENT_COLUMNS if name != "text"),
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "sha2(bytes, 256) = digest AS is_lossless",
    )


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with Iterates(spark) as results:
        for _, stage in filter_stages:
            docs = results.advance(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run(build_session(), tables).write.parquet(output)
