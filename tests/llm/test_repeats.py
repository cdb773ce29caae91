"""Test full and incremental substring deduplication against a brute-force sliding window."""

import hashlib
import random

import pytest

from stallhouse.llm import queries
from stallhouse.llm.repeats import remove_matched_repeats, deduplicate_substrings
from stallhouse.llm.suffix_index import SuffixIndex
from stallhouse.llm.tables import prepare_corpus
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_document_texts,
)
from tests.support import collect_by_key, get_data_folder, shuffles


def collect_results_by_doc(df):
    return {row.doc_id: (list(map(tuple, row.spans)), row.kept) for row in df.collect()}


def test_removes_exactly_the_bytes_in_duplicate_spans(spark):
    source = generate_text("source", 200)
    long_text = generate_text("long", 120_000)
    texts = [source, source, *(f"{n}<{source[n : 2 * n]}>{n}" for n in range(90, 130))]
    texts += [
        "a" * 99,
        "a" * 100,
        "a" * 5000,
        "ab" * 300,
        long_text + long_text[:70_000],
        *EDGE_CASE_TEXTS,
    ]
    text_to_split = generate_text("halves", 30)[:140]
    texts += [
        text_to_split[:70],
        text_to_split[70:],
        text_to_split,
        "é" * 80,
        "è" + "é" * 80 + "è",
    ]
    result = deduplicate_substrings(make_documents(spark, texts))
    assert collect_results_by_doc(result) == brute_force.remove_duplicate_spans(
        dict(enumerate(texts))
    )


@pytest.fixture(scope="module")
def grown(spark, tmp_path_factory):
    """Build a suffix index from five batches of ten texts, reopening it for each batch.

    The texts use a two-letter alphabet, so short repeats are frequent.
    """
    rng = random.Random(2)
    folder = str(tmp_path_factory.mktemp("index"))
    texts = ["".join(rng.choices("ab", k=rng.randrange(600))) for _ in range(50)]
    corpus_df = prepare_corpus(make_documents(spark, texts))
    level_sizes = []
    for batch in range(5):
        with SuffixIndex(spark, folder, shards=3, min_bytes=17, head_bytes=8) as index:
            index.add(corpus_df.filter(f"doc_id DIV 10 = {batch}"))
            level_sizes.append(index.level_sizes)
    return (
        index,
        corpus_df,
        level_sizes,
        brute_force.remove_duplicate_spans(dict(enumerate(texts)), 17),
    )


def test_equal_size_levels_merge_before_next_batch(spark, grown):
    assert grown[2] == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]
    assert not [
        table for table in spark.catalog.listTables() if "suffixes" in table.name
    ]


@pytest.mark.parametrize("group_stretches", [0, 20, 10**6])
def test_incremental_index_is_exact_for_any_skew_threshold(grown, group_stretches):
    index, corpus_df, _, expected = grown
    result = remove_matched_repeats(
        corpus_df, index.matches(), 17, group_stretches=group_stretches
    )
    assert collect_results_by_doc(result) == expected


def test_common_phrase_does_not_shuffle_one_row_per_window(spark, tmp_path):
    # Synthetic data: surround a common phrase with digests unique to each text.
    digests = [hashlib.sha512(bytes(n)).hexdigest()[:70] for n in range(1400)]
    phrase = "this very phrase stands in the middle of every single document"
    texts = [
        f"{left}{phrase}{right}" for left, right in zip(digests[::2], digests[1::2])
    ]
    texts.append(f"<{texts[0][20:150]}>")
    corpus_df = prepare_corpus(make_documents(spark, texts))
    with SuffixIndex(spark, str(tmp_path), shards=2) as index:
        index.add(corpus_df)
    with shuffles(spark) as shuffle_row_counts:
        result = collect_results_by_doc(
            remove_matched_repeats(corpus_df, index.matches())
        )
    assert result == brute_force.remove_duplicate_spans(dict(enumerate(texts)))
    assert max(shuffle_row_counts) < 8 * len(texts)


def test_incremental_matches_deduplicate_latest_batch(grown):
    index, corpus_df, _, expected = grown
    result = remove_matched_repeats(corpus_df, index.matches(since_batch=4), 17).filter(
        "doc_id >= 40"
    )
    assert collect_results_by_doc(result) == {
        doc_id: expected[doc_id] for doc_id in range(40, 50)
    }


def test_can_preserve_partially_matched_multibyte_characters(spark):
    shared_text = generate_text("shared", 30)
    result = deduplicate_substrings(
        make_documents(spark, [f"é{shared_text}🙂", f"©{shared_text}🙃"]), 100, 1, True
    )
    assert collect_by_key(result, "doc_id", "kept")[1].decode() == "©🙃"


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(make_documents(spark, [])).isEmpty()


def test_repeated_passages_match_brute_force_on_shared_dataset(spark):
    texts = read_document_texts()
    result = queries.repeated_passages(spark, get_data_folder("sf0.01"))
    assert collect_by_key(result, *result.columns) == {
        doc_id: (
            size := len(texts[doc_id].encode()),
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (spans, retained_bytes) in brute_force.remove_duplicate_spans(
            texts
        ).items()
    }


def test_orders_documents_by_id_across_full_int64_range(spark):
    texts = dict.fromkeys(
        [2**63 - 1, -1, -(2**63), 0], "a" * 150 + generate_text("any id", 40)
    )
    docs_df = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    assert collect_results_by_doc(
        deduplicate_substrings(docs_df, batches=1)
    ) == brute_force.remove_duplicate_spans(texts)
