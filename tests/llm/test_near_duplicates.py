"""Test DartMinHash signatures, and check near-duplicate clusters against an all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from stallhouse.llm import dart_minhash, queries
from stallhouse.llm.near_duplicates import (
    find_similarity_components,
    cluster_near_duplicates,
)
from stallhouse.session import scratch_folder
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_document_texts,
)
from tests.support import collect_by_key, get_data_folder, shuffles


@pytest.mark.parametrize("scale", [0.05, 1, 40])
def test_signature_collision_rate_matches_weighted_jaccard(scale):
    rng = np.random.default_rng(1)
    weights = scale * rng.exponential(size=(2, 60))
    elements = np.tile(rng.integers(2**63, size=60, dtype=np.uint64), 2)
    signature_a, signature_b = dart_minhash.compute_signatures(
        np.repeat([0, 1], 60), elements, weights.ravel(), 8000
    )
    expected = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (signature_a == signature_b).mean() == pytest.approx(expected, abs=0.02)


def test_signature_is_independent_of_other_texts_in_batch():
    def compute_text_signatures(texts):
        return dart_minhash.compute_signatures(
            *dart_minhash.weighted_shingles(pa.array(texts), 5), 64
        )

    texts = ["", "one", generate_text(1, 300), "again " * 50]
    assert (
        compute_text_signatures(texts)
        == np.vstack([compute_text_signatures([text]) for text in texts])
    ).all()


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def test_clusters_match_brute_force(spark):
    base_text = generate_text("base", 150)
    long_text = generate_text("long", 150_000)
    chain = [generate_text("chain", 150)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], step, 3))
    texts = [
        base_text,
        base_text,
        base_text.upper(),
        *(apply_random_edits(base_text, n, n % 7) for n in range(60)),
        *chain,
    ]
    texts += [
        long_text,
        apply_random_edits(long_text, 1, 500),
        "again " * 50,
        "again " * 45,
        "again " * 20,
        *EDGE_CASE_TEXTS,
    ]
    clusters = collect_by_key(
        cluster_near_duplicates(make_documents(spark, texts)),
        "doc_id",
        "class_id",
        "is_kept",
    )
    expected = brute_force.find_near_duplicate_clusters(dict(enumerate(texts)))
    assert clusters == {
        doc_id: (label, doc_id == label) for doc_id, label in expected.items()
    }


def test_repeated_phrase_does_not_cluster_unrelated_texts(spark):
    texts = [generate_text(n, 60) + " buy now" * 500 for n in range(2)]
    clusters_df = cluster_near_duplicates(make_documents(spark, texts))
    assert collect_by_key(clusters_df, "doc_id", "class_id") == {0: 0, 1: 1}


def test_finds_all_edges_in_bucket_of_many_unrelated_pairs(spark):
    members_df = spark.range(160).selectExpr(
        "id AS doc_id", "0L AS bucket", "160 AS count"
    )
    units_df = members_df.selectExpr(
        "doc_id", "sequence(doc_id DIV 2 * 9, doc_id DIV 2 * 9 + 8) AS units"
    )
    with scratch_folder(spark) as scratch:
        labels = collect_by_key(
            find_similarity_components(members_df, units_df, 0.8, scratch),
            "node",
            "component",
        )
    assert {doc_id: label // 2 for doc_id, label in labels.items()} == {
        n: n // 2 for n in range(160)
    }


def test_near_duplicates_and_shared_boilerplate_avoid_quadratic_shuffle(spark):
    base_text = generate_text("base", 120)
    boilerplate = generate_text("boilerplate", 100)
    texts = [apply_random_edits(base_text, n, 1) for n in range(1000)]
    texts += [f"{boilerplate} {generate_text(n, 20)}" for n in range(1000)]
    with shuffles(spark) as shuffle_row_counts:
        clusters = collect_by_key(
            cluster_near_duplicates(make_documents(spark, texts)), "doc_id", "class_id"
        )
    assert clusters == {
        doc_id: 0 if doc_id < 1000 else doc_id for doc_id in range(2000)
    }
    assert max(shuffle_row_counts) < 60 * len(texts)


def test_large_cluster_outliers_avoid_quadratic_shuffle(spark):
    base_text = generate_text("base", 150)
    texts = [apply_random_edits(base_text, n, n % 6) for n in range(1500)]
    with shuffles(spark) as shuffle_row_counts:
        clusters = collect_by_key(
            cluster_near_duplicates(make_documents(spark, texts)), "doc_id", "class_id"
        )
    assert clusters == brute_force.find_near_duplicate_clusters(dict(enumerate(texts)))
    assert max(shuffle_row_counts) < 150 * len(texts)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).isEmpty()


def test_near_duplicates_match_brute_force_on_shared_dataset(spark):
    clusters = collect_by_key(
        queries.near_duplicates(spark, get_data_folder("sf0.001")), "doc_id", "class_id"
    )
    assert clusters == brute_force.find_near_duplicate_clusters(
        read_document_texts("sf0.001")
    )
