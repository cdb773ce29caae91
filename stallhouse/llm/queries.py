"""Queries that run each corpus operator on a folder of Parquet tables with default parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallhouse.llm import bpe, main_text, ppm
from stallhouse.llm.decontamination import find_benchmark_matches
from stallhouse.llm.near_duplicates import cluster_near_duplicates
from stallhouse.llm.repeats import deduplicate_substrings
from stallhouse.llm.resampling import get_clean_doc_ids, importance_sample
from stallhouse.llm.tables import read_table
from stallhouse.llm.unigram import unigram_scores

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a PPM model and a unigram baseline, both trained on an 80% split."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = F.expr("crc32(string(doc_id)) % 5 = 1")
    train_docs = documents.filter(~is_held_out)
    baseline_scores = unigram_scores(documents, train_docs)
    ppm_scores = ppm.score_documents(documents, ppm.train(train_docs, normalized=True))
    joined = baseline_scores.join(ppm_scores, "doc_id")
    return joined.select("doc_id", is_held_out.alias("held_out"), *joined.columns[1:])


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.from_ranks(RANKS_FILE)
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(documents, vocabulary).selectExpr(
        "doc_id", "ids", "bigint(coalesce(try_element_at(stops, -1), 0)) AS n_chars"
    )
    return bpe.decode(encoded, vocabulary).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(bytes, 256) AS decoded_sha256",
        "n_chars",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's substring deduplication counts and a digest of the remaining bytes."""
    return deduplicate_substrings(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages that declare an article."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = main_text.extract_main_text(pages, main_text.learn_weights(pages))
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark contamination, returning one row per matching document and benchmark item."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_matches(documents, benchmark)


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled clean, and flag whether it is sampled."""
    target_ids = get_clean_doc_ids(read_table(spark, data_dir, "labels"))
    return importance_sample(read_table(spark, data_dir, "documents"), target_ids)
