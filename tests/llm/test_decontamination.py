"""Test SimHash windows, the Hamming index and benchmark matching against brute-force results."""

import random

import numpy as np
import pyarrow as pa
import pytest

from stallhouse.llm import decontamination, queries
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_shared_rows,
    read_document_texts,
    with_colliding_columns,
)
from tests.support import collect_by_key, get_data_folder, collect_rows


@pytest.mark.parametrize("size", decontamination.STRIDES)
def test_fingerprint_is_bitwise_majority_of_word_hashes(spark, size):
    hashes = np.random.default_rng(size).integers(-(2**63), 2**63, 70)
    df = spark.createDataFrame(pa.table({"id": [1], "hashes": [hashes]}))
    actual = collect_by_key(
        decontamination.window_fingerprints(df, "id", size, 3), "start", "fingerprint"
    )
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    assert actual == {
        start: np.packbits(2 * bits[start : start + size].sum(axis=0) > size).view(
            np.int64
        )[0]
        for start in range(0, 71 - size, 3)
    }


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_index_finds_exactly_the_fingerprints_within_hamming_radius(spark, radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(30)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 12)) for n in range(1500)
    ]
    probes = [rng.choice(fingerprints) ^ mask for mask in flip_masks]

    def create_fingerprint_df(id_col, values):
        signed = np.array(values, np.uint64).view(np.int64)
        return spark.createDataFrame(
            pa.table({id_col: range(len(values)), "fingerprint": signed})
        )

    index = decontamination.build_block_index(
        create_fingerprint_df("item", fingerprints), radius
    )
    actual = decontamination.join_within_radius(
        create_fingerprint_df("probe", probes), index, radius
    )
    assert set(collect_rows(actual, "probe", "item")) == {
        (probe_id, item_id)
        for probe_id, probe_fingerprint in enumerate(probes)
        for item_id, item_fingerprint in enumerate(fingerprints)
        if (probe_fingerprint ^ item_fingerprint).bit_count() <= radius
    }


def create_benchmark_df(spark, items):
    return with_colliding_columns(
        spark.createDataFrame(items, "item_id bigint, text string"), "doc_id"
    )


def collect_similarities(matches):
    return {
        (doc_id, item_id): score
        for doc_id, item_id, score in collect_rows(
            matches, "doc_id", "item_id", "similarity"
        )
    }


def test_benchmark_matches_agree_with_brute_force(spark):
    items = [(n, generate_text(n, n)) for n in (1, 2, 4, 5, 9, 14, 20, 27, 37, 50, 130)]
    items += [
        (None, generate_text("no id", 12)),
        (200, "yes no " * 9 + "maybe"),
        items[5],
        (201, None),
        (202, "?"),
    ]
    texts = [
        generate_text("long", 20_000, 10**9),
        *EDGE_CASE_TEXTS,
        "yes no " * 4 + "maybe",
    ]
    for i, (_, item_text) in enumerate(items[:13]):
        words = item_text.split()
        prefix = generate_text(-i, i + 30, 10**9)
        suffix = generate_text("z", 9, 10**9)
        texts += [
            item_text,
            f"{prefix} {item_text}",
            f"{prefix}\n{', '.join(words).upper()}! {suffix}",
        ]
        texts += [
            " ".join([*words[1:], suffix]),
            " ".join([prefix, *words[: len(words) // 2], suffix]),
        ]
        words[len(words) // 2] = "changed"
        texts.append(" ".join([prefix, *words, suffix]))
    actual = decontamination.find_benchmark_matches(
        make_documents(spark, texts), create_benchmark_df(spark, items)
    )
    expected = brute_force.benchmark_matches(dict(enumerate(texts)), items)
    assert collect_similarities(actual) == pytest.approx(expected)
    assert min(expected.values()) < 0.85


@pytest.mark.parametrize("texts, items", [([], [(1, "a b")]), (["a b"], [])])
def test_empty_input_returns_no_matches(spark, texts, items):
    assert decontamination.find_benchmark_matches(
        make_documents(spark, texts), create_benchmark_df(spark, items)
    ).isEmpty()


def test_benchmark_leaks_on_shared_dataset(spark):
    items = [(row["item_id"], row["text"]) for row in read_shared_rows("benchmark")]
    actual = collect_similarities(
        queries.benchmark_leaks(spark, get_data_folder("sf0.01"))
    )
    assert actual == brute_force.benchmark_matches(read_document_texts(), items) != {}
