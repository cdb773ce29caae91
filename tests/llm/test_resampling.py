"""Test importance resampling: the sampling distribution and accuracy on held-out labels."""

import math

import pytest

from stallhouse.llm import queries
from stallhouse.llm.resampling import get_clean_doc_ids, gumbel_top_k, importance_sample
from stallhouse.llm.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support import collect_by_key, get_data_folder, collect_rows, collect_values


@pytest.mark.parametrize("k", [0, 1, 777, 5000, 6000])
def test_gumbel_top_k_selects_highest_sample_keys(spark, k):
    weights_df = spark.range(5000).selectExpr(
        "id AS doc_id", "IF(id < 9, 1e9 * id, id % 3) log_weight"
    )
    flags = [
        is_kept
        for _, is_kept in collect_rows(
            gumbel_top_k(weights_df, k), "sample_key", "is_kept"
        )
    ]
    assert flags == sorted(flags) and sum(flags) == min(k, 5000)


def test_samples_documents_in_proportion_to_weight(spark):
    weights_df = spark.range(400_000).selectExpr(
        "id AS doc_id", "id % 2 * ln(3) AS log_weight"
    )
    high_weight_count = (
        gumbel_top_k(weights_df, 4000).filter("is_kept AND log_weight > 0").count()
    )
    assert high_weight_count / 4000 == pytest.approx(0.75, abs=0.025)


def test_keeps_clean_and_drops_low_quality_held_out_documents(spark):
    docs_df, labels_df = (
        read_table(spark, get_data_folder("sf0.1"), name)
        for name in ("documents", "labels")
    )
    sample_df = importance_sample(
        docs_df, get_clean_doc_ids(labels_df.filter("doc_id % 3 > 0"))
    )
    held_out_df = sample_df.join(
        labels_df.filter("doc_id % 3 = 0 AND toxic = 0"), "doc_id"
    )
    retention_df = (
        held_out_df.selectExpr("quality", "INT(is_kept) AS kept")
        .groupBy("quality")
        .avg("kept")
    )
    retention_by_quality = collect_by_key(retention_df, *retention_df.columns)
    assert retention_by_quality[1] > 0.985 and retention_by_quality[0] < 0.05


def ids(spark, *doc_ids):
    return spark.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id bigint")


def test_edge_cases_get_finite_weights_and_documents_closest_to_target_are_sampled(
    spark,
):
    texts = [generate_text(n, 300, 50) for n in range(20)] + [
        "### $$$ " * 100_000,
        *EDGE_CASE_TEXTS,
    ]
    sample_df = importance_sample(
        make_documents(spark, texts), ids(spark, *range(10), 1, None, 999), k=20
    )
    rows = collect_by_key(sample_df, "doc_id", "log_weight", "is_kept")
    assert all(math.isfinite(weight) for weight, _ in rows.values())
    assert [is_kept for _, is_kept in rows.values()] == [
        doc_id < 20 for doc_id in range(len(texts))
    ]


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_empty_target_set_keeps_all_documents(spark, texts):
    sample_df = importance_sample(make_documents(spark, texts), ids(spark))
    assert collect_values(sample_df, "is_kept") == [True] * len(texts)


def test_quality_sample_covers_every_document_in_shared_dataset(spark):
    decisions = collect_by_key(
        queries.quality_sample(spark, get_data_folder("sf0.01")), "doc_id", "is_kept"
    )
    assert len(decisions) == 1000 and 700 < sum(decisions.values()) < 900
