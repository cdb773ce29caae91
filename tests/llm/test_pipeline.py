"""Test the pipeline end to end on synthetic documents, with one injected case per stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stallhouse.llm import bpe, queries
from stallhouse.session import materialize
from tests.llm.support import COLLIDING_COLUMNS, generate_text
from tests.support import collect_by_key, get_initial_plan, collect_values

ITEM = generate_text("item", 30, 300)
PASSAGE = generate_text("passage", 60, 300)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 200, 300) for doc_id in range(60)} | {
    60: generate_text("long", 60_000, 300)
}
INJECTED_DOCS = {
    100: "### $$$ BUY!! " * 3000,
    101: CLEAN_DOCS[0],
    102: CLEAN_DOCS[1] + " w1",
    103: f"{generate_text(103, 150, 300)} {PASSAGE}",
    104: f"{generate_text(104, 150, 300)}\n{PASSAGE}",
    105: f"{generate_text(105, 150, 300)} {ITEM}",
}


def write_tables(folder, rows):
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        name: pa.nulls(len(rows), pa.string())
        for name in ("lang", "source", *COLLIDING_COLUMNS)
    }
    tables = {
        "documents": columns | {"n_chars": pa.nulls(len(rows), pa.int64())},
        "labels": {
            "doc_id": [*range(40), 100],
            "quality": [1] * 40 + [0],
            "toxic": [None] + [0] * 40,
        },
        "benchmark": {"item_id": [1], "text": [ITEM]},
    }
    for name, table in tables.items():
        pq.write_table(pa.table(table), folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_removes_only_its_injected_case(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, write_tables(tmp_path, list((CLEAN_DOCS | INJECTED_DOCS).items()))
    )
    decoded_df = bpe.decode(result, bpe.Vocabulary.from_ranks(queries.RANKS_FILE))
    expected = CLEAN_DOCS | {
        103: INJECTED_DOCS[103],
        104: INJECTED_DOCS[104].removesuffix(PASSAGE),
    }
    assert collect_by_key(decoded_df, "doc_id", "text") == expected
    assert all(collect_values(result, "is_lossless"))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_nulls_and_duplicate_ids(spark, tmp_path, name, stage):
    rows = [(200, None), (201, "twice"), (201, "twice"), (201, None), (None, "no id")]
    folder = write_tables(tmp_path, rows)
    result = materialize(
        stage(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    )
    assert collect_values(result, "doc_id") == [200, 201]
    assert name == "tokens" or result.columns == corpus_pipeline.DOCUMENT_COLUMNS


def test_tokenize_uses_one_python_worker_per_task(spark, tmp_path):
    folder = write_tables(tmp_path, [(1, "some words")])
    tokens_df = corpus_pipeline.tokenize(
        spark, spark.read.parquet(f"{folder}/documents.parquet"), ""
    )
    assert get_initial_plan(tokens_df).count("MapInArrow") == 1


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).isEmpty()
