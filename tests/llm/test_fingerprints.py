"""Test that weighted MinHash collision rates match the exact generalised Jaccard similarity."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stallhouse.llm.fingerprints import (
    SAMPLES,
    compute_fingerprints,
    fingerprint_similarity,
    term_weights,
)
from tests.llm.brute_force import jaccard, split_words
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support import collect_by_key, get_initial_plan, collect_rows


def test_term_weights_match_word_counts(spark):
    texts = [generate_text(1, 500, 40), "A a\tb", "x"]
    docs_df = spark.createDataFrame(pa.table({"id": range(3), "text": texts}))
    doc_counts = [(n, Counter(split_words(text))) for n, text in enumerate(texts)]
    expected = [
        (n, weight, counts.total())
        for n, counts in doc_counts
        for weight in counts.values()
    ]
    assert collect_rows(
        term_weights(docs_df, ["id"]), "id", "weight", "total"
    ) == sorted(expected)


def test_fingerprint_similarity_is_unbiased_jaccard_estimate(spark):
    rng = np.random.default_rng(3)
    texts = [
        " ".join(f"{pair}:{term} " * weight for term, weight in enumerate(weights))
        for pair in range(400)
        for weights in rng.geometric([[0.3], [0.1 + pair / 800]], (2, 2 + pair % 50))
    ]
    fingerprints = (
        compute_fingerprints(make_documents(spark, texts))
        .toArrow()
        .sort_by("doc_id")["fingerprint"][:800]
    )
    pairs_df = spark.createDataFrame(
        pa.table({"a": fingerprints[::2], "b": fingerprints[1::2]})
    )
    estimates = np.array(
        pairs_df.select(fingerprint_similarity("a", "b")).collect()
    ).ravel()
    counts = [Counter(split_words(text)) for text in texts]
    exact = np.array(list(map(jaccard, counts[::2], counts[1::2])))
    assert estimates.mean() == pytest.approx(exact.mean(), abs=0.01)
    binomial_variance = (exact * (1 - exact) / SAMPLES).mean()
    assert ((estimates - exact) ** 2).mean() == pytest.approx(
        binomial_variance, rel=0.25
    )


def test_equal_word_counts_give_equal_fingerprints_without_python_udfs(spark):
    long_text = generate_text("long", 200_000, 10**6)
    result = compute_fingerprints(
        make_documents(
            spark, ["b A b", "a b\nB", "a b", long_text, long_text, *EDGE_CASE_TEXTS]
        )
    )
    fingerprints = collect_by_key(result, "doc_id", "fingerprint")
    groups = [
        {doc_id for doc_id in fingerprints if fingerprints[doc_id] == value}
        for value in set(fingerprints.values())
    ]
    duplicate_groups = {frozenset(group) for group in groups if len(group) > 1}
    assert duplicate_groups == set(map(frozenset, [{None, 0, 1}, {3, 4}, {5, 6, 7}]))
    assert {len(value) for value in fingerprints.values()} == {4 * SAMPLES}
    assert "Python" not in get_initial_plan(
        result
    ) and "InArrow" not in get_initial_plan(result)


def test_empty_input_returns_no_fingerprints(spark):
    assert compute_fingerprints(make_documents(spark, [])).isEmpty()
