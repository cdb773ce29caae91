"""Test PPM against an explicit-exclusion reference, and the unigram baseline against token counts."""

import math
import zlib
from collections import Counter, defaultdict

import pytest

from stallhouse.llm import ppm, queries
from stallhouse.llm.unigram import unigram_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_document_texts,
)
from tests.support import collect_by_key, get_data_folder

TRAINING_TEXTS = [
    "abracadabra",
    "Abra  cadabra\n",
    generate_text(1, 800, 60),
    generate_text(2, 800, 60),
    None,
    "é🙂",
]
TEXTS_TO_SCORE = [
    *TRAINING_TEXTS,
    "abrac",
    "zebra",
    generate_text(3, 500, 90),
    "ab " * 400_000,
    *EDGE_CASE_TEXTS,
]


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def count_ngrams(text, order, normalized):
    data = b" ".join(tokens(text)) if normalized else (text or "").encode()
    padded = bytes([ppm.START] * order) + data + bytes([ppm.END])
    return Counter(
        (padded[n - order : n], padded[n]) for n in range(order, len(padded))
    )


def compute_reference_ppm_scores(training_texts, texts_to_score, order, normalized):
    context_counts = defaultdict(Counter)
    for text in training_texts:
        for (context, byte), count in count_ngrams(text, order, normalized).items():
            for start in range(order + 1):
                context_counts[context[start:]][byte] += count

    def probability(context, byte):
        escape_prob, excluded = 1.0, set()
        for counts in filter(
            None, (context_counts[context[start:]] for start in range(order + 1))
        ):
            denominator = sum(
                counts[symbol] for symbol in counts.keys() - excluded
            ) + len(counts)
            if byte in counts:
                return escape_prob * counts[byte] / denominator
            escape_prob, excluded = (
                escape_prob * len(counts) / denominator,
                excluded | counts.keys(),
            )
        return escape_prob / (256 - len(excluded))

    for context, _ in count_ngrams("abrac zebra", order, normalized):
        assert sum(probability(context, byte) for byte in range(256)) == pytest.approx(
            1
        )
    return [
        sum(
            n * math.log10(probability(*ngram))
            for ngram, n in count_ngrams(text, order, normalized).items()
        )
        for text in texts_to_score
    ]


def compute_reference_unigram_scores(training_texts, texts_to_score):
    counts = Counter(token for text in training_texts for token in tokens(text))
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    return [
        (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
            pytest.approx(
                sum(
                    math.log10((counts[token] + 0.5) / smoothed_total)
                    for token in doc_tokens
                )
            ),
        )
        for doc_tokens in map(tokens, texts_to_score)
    ]


@pytest.mark.parametrize(
    "training, order, normalized, common_keys",
    [
        (TRAINING_TEXTS, 0, False, 1000),
        (TRAINING_TEXTS, 3, True, 40),
        (TRAINING_TEXTS, 6, False, 0),
        ([], 2, False, 9),
    ],
)
def test_ppm_scores_match_reference(spark, training, order, normalized, common_keys):
    model = ppm.train(make_documents(spark, training), order, normalized)
    scores = collect_by_key(
        ppm.score_documents(make_documents(spark, TEXTS_TO_SCORE), model, common_keys),
        "doc_id",
        "score",
    )
    assert list(scores.values()) == pytest.approx(
        compute_reference_ppm_scores(training, TEXTS_TO_SCORE, order, normalized)
    )


@pytest.mark.parametrize("training, common_keys", [(TRAINING_TEXTS, 30), ([], 1000)])
def test_unigram_scores_match_reference(spark, training, common_keys):
    scores = unigram_scores(
        make_documents(spark, TEXTS_TO_SCORE),
        make_documents(spark, training),
        common_keys,
    )
    assert list(
        collect_by_key(scores, *scores.columns).values()
    ) == compute_reference_unigram_scores(training, TEXTS_TO_SCORE)


def test_empty_input_returns_no_scores(spark):
    empty_df = make_documents(spark, [])
    assert ppm.score_documents(empty_df, ppm.train(empty_df)).isEmpty()
    assert unigram_scores(empty_df, empty_df).isEmpty()


def test_language_model_scores_match_reference_on_shared_dataset(spark):
    texts = read_document_texts("sf0.001")
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts}
    training_texts = [text for doc_id, text in texts.items() if not held_out[doc_id]]
    scores = queries.language_model_scores(spark, get_data_folder("sf0.001")).toArrow()
    assert collect_by_key(scores, "doc_id", "held_out") == held_out
    baseline = collect_by_key(
        scores, "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert list(baseline.values()) == compute_reference_unigram_scores(
        training_texts, texts.values()
    )
    expected = compute_reference_ppm_scores(training_texts, texts.values(), 5, True)
    assert list(collect_by_key(scores, "doc_id", "score").values()) == pytest.approx(
        expected
    )
