"""Test BPE token IDs against tiktoken, offsets against `tokenizers`, and lossless round trips."""

import base64
import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from stallhouse.llm import bpe, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_document_texts,
    with_colliding_columns,
)
from tests.support import collect_by_key, get_data_folder

# The pre-tokenization regex used with the rank files.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_ranks(queries.RANKS_FILE)


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.RANKS_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def generate_edge_case_texts():
    rng = random.Random(6)
    fragments = [*"   \n\t\r\x85\xa0   　​\x1c'.!—©1²あ中é🙂", "'s", "'ll", "the", "a"]
    return ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary, expected_ids):
    code_points = [*range(0xD800), *range(0xE000, 0x32400)]
    unicode_text = "".join(f"a{chr(code_point)}'s" for code_point in code_points)
    texts = [
        *generate_edge_case_texts(),
        *EDGE_CASE_TEXTS,
        generate_text(1, 300_000),
        "ab" * 3000,
        unicode_text,
    ]
    encoded = bpe.encode(
        with_colliding_columns(make_documents(spark, texts), "ids", "bytes"),
        vocabulary,
        False,
    )
    decoded = bpe.decode(encoded, vocabulary).filter("doc_id > 0").toArrow()
    expected = {
        doc_id: (expected_ids(text or ""), text or "", "clash")
        for doc_id, text in enumerate(texts)
        if doc_id
    }
    assert {
        r["doc_id"]: (r["ids"], r["text"], r["key"]) for r in decoded.to_pylist()
    } == expected


def test_offsets_match_tokenizers_library(spark, vocabulary):
    texts = generate_edge_case_texts()
    rows = bpe.encode(
        spark.createDataFrame(pa.table({"text": texts})), vocabulary
    ).collect()
    encodings = Tokenizer.from_str(vocabulary.definition).encode_batch(texts)
    assert [list(zip(row.starts, row.stops)) for row in rows] == [
        e.offsets for e in encodings
    ]


def test_truncated_utf8_and_unknown_ids_decode_to_replacement_chars(
    spark, vocabulary, expected_ids
):
    char_token_ids = expected_ids("𐍈")
    ids = [char_token_ids, char_token_ids[:-1], [-1, None, 10**6], [], None]
    decoded = bpe.decode(
        spark.createDataFrame(pa.table({"ids": ids})), vocabulary
    ).collect()
    assert len(char_token_ids) > 1
    assert [row.text for row in decoded] == ["𐍈", "�", "�" * 3, "", ""]


@pytest.mark.parametrize("texts, rows", [([], 0), ([None], 4)])
def test_preserves_rows_with_null_text_or_id(spark, vocabulary, texts, rows):
    decoded = bpe.decode(
        bpe.encode(make_documents(spark, texts), vocabulary), vocabulary
    )
    assert [row.text for row in decoded.collect()] == [""] * rows


def test_token_round_trip_on_shared_dataset(spark, expected_ids):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    result = queries.token_round_trip(spark, get_data_folder("sf0.01"))
    assert collect_by_key(result, *result.columns) == {
        doc_id: (
            len(ids := expected_ids(text)),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(text),
            len(text),
        )
        for doc_id, text in read_document_texts().items()
    }
