"""Tests for full loads and builds: reruns, rejected input, failures and recovery."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from stallhouse.model import catalog
from stallhouse.model.star import STAR_TABLES
from stallhouse.operators.constraints import ConstraintError, enforce
from stallhouse.plans import build
from stallhouse.plans.raw_load import FILE_LOG_TABLE, link_raw_layer, load_raw_csv
from stallhouse.plans.star_load import (
    find_key_violations,
    get_quarantine_table_name,
    store_star,
)
from stallhouse.quality import checks, gate
from stallhouse.sources.schemas import RAW_TABLES
from stallhouse.storage.audit import LoadError, read_run_log
from tests.odd_rows import generate_edge_case_tables, write_extracts
from tests.support import (
    assert_same_rows,
    collect_by_key,
    load_raw,
    collect_rows,
    create_source_table,
    run_reference_query,
    stopped_while_writing,
    collect_values,
)


def test_reload_replaces_rows_and_preserves_audit_trail(spark, warehouse, tmp_path):
    tables = generate_edge_case_tables(seed=1) | {"raw_sellers": []}
    old_tables = generate_edge_case_tables(seed=2)
    first_run = load_raw_csv(
        spark, write_extracts(tmp_path / "old", old_tables), warehouse.root
    )
    second_run = load_raw_csv(
        spark, write_extracts(tmp_path / "new", tables), warehouse.root
    )
    for name in RAW_TABLES:
        loaded_df = warehouse.table(name).drop("source_file")
        assert_same_rows(loaded_df, create_source_table(name, tables[name]))

    row_counts = {name: len(tables[name]) for name in RAW_TABLES}
    file_log_df = warehouse.table(FILE_LOG_TABLE)
    latest_run_df = file_log_df.filter(file_log_df.run_id == second_run.run_id)
    assert collect_by_key(latest_run_df, "target_table", "rows_loaded") == row_counts
    assert file_log_df.count() == 2 * len(RAW_TABLES)
    assert collect_by_key(
        read_run_log(warehouse), "run_id", "status", "rows_loaded"
    ) == {
        first_run.run_id: ("SUCCESS", first_run.rows_read),
        second_run.run_id: ("SUCCESS", sum(row_counts.values())),
    }


def test_missing_file_or_bad_value_is_logged_and_leaves_tables_unchanged(
    spark, warehouse, tmp_path
):
    load_raw(warehouse, tmp_path / "earlier", raw_sellers=[("s",)])
    before = warehouse.snapshot().tables
    with pytest.raises(LoadError):
        load_raw_csv(spark, str(tmp_path / "nowhere"), warehouse.root)
    # Synthetic bad record with a non-numeric zip prefix.
    invalid_extracts = write_extracts(
        tmp_path / "damaged", {"raw_sellers": [dict(enumerate("sxyz"))]}
    )
    with pytest.raises(LoadError, match="seller_zip_code_prefix"):
        load_raw_csv(spark, invalid_extracts, warehouse.root)
    empty_extracts = write_extracts(tmp_path / "hollow", {}, raw_orders="orders.csv")
    (tmp_path / "hollow" / "orders.csv").write_text("")
    with pytest.raises(LoadError, match="raw_orders"):
        load_raw_csv(spark, empty_extracts, warehouse.root)
    assert warehouse.snapshot().tables == before
    runs = collect_rows(read_run_log(warehouse), "failure_kind", "status")
    assert runs == [("bad_record", "FAILED"), *[("missing_file", "FAILED")] * 2]


def test_rejects_multiple_files_matching_one_extract(spark, warehouse, tmp_path):
    extracts = write_extracts(tmp_path / "extracts", {})
    (tmp_path / "extracts" / "orders.csv.old").write_text("header")
    with pytest.raises(LoadError, match="orders.csv.old"):
        load_raw_csv(spark, extracts, warehouse.root)


def test_failed_build_resumes_without_rerunning_completed_steps(warehouse, odd_sources):
    link_raw_layer(warehouse, odd_sources)
    with stopped_while_writing("fact_review"):
        build.build(warehouse)
    partial_snapshot = warehouse.snapshot()
    assert (
        "fact_order_item" in partial_snapshot and "fact_payment" not in partial_snapshot
    )
    assert build.get_pending_steps(partial_snapshot) == [
        build.ADDITIONAL_FACTS,
        build.MART_LAYER,
    ]

    build.resume(warehouse)
    final_snapshot = warehouse.snapshot()
    assert all(
        final_snapshot.tables[name] == table
        for name, table in partial_snapshot.tables.items()
    )
    assert build.get_pending_steps(final_snapshot) == []
    statuses = collect_by_key(read_run_log(warehouse), "job_name", "status")
    assert statuses == {"build": "FAILED", "resume": "SUCCESS"}
    scorecard_df = final_snapshot["mart_seller_scorecard"].drop("seller_sk")
    assert_same_rows(
        scorecard_df, run_reference_query("mart_seller_scorecard", odd_sources)
    )

    link_raw_layer(warehouse, odd_sources)
    assert build.get_pending_steps(warehouse.snapshot()) == list(build.STEPS)


def test_dimension_rebuild_preserves_and_never_reuses_surrogate_keys(
    warehouse, tmp_path
):
    def load_and_collect_keys(ids):
        load_raw(
            warehouse, tmp_path / ids, raw_customers=[(customer,) for customer in ids]
        )
        with warehouse.commit() as commit:
            store_star(commit, ["dim_customer"])
        return collect_by_key(
            warehouse.table("dim_customer"), "customer_id", "customer_sk"
        )

    first_keys, second_keys, third_keys = map(load_and_collect_keys, ["bcd", "b", "ab"])
    assert first_keys["b"] == second_keys["b"] == third_keys["b"]
    assert third_keys["a"] > max(first_keys.values())


@pytest.mark.parametrize(
    "name", [name for name, table in STAR_TABLES.items() if table.staged]
)
def test_every_staged_key_is_loaded_or_quarantined_with_reason(odd_warehouse, name):
    snapshot = odd_warehouse.snapshot()
    natural_key = STAR_TABLES[name].natural_key
    loaded_keys = set(collect_rows(snapshot[name], *natural_key))
    quarantined_rows = collect_rows(
        snapshot[get_quarantine_table_name(name)], "quarantine_reason", *natural_key
    )
    reasons_by_key = {row[1:]: row[0] for row in quarantined_rows}
    assert reasons_by_key and not loaded_keys & reasons_by_key.keys()
    assert loaded_keys | reasons_by_key.keys() == set(
        collect_rows(snapshot[STAR_TABLES[name].staged], *natural_key)
    )
    for key_values, reason in reasons_by_key.items():
        assert reason == ("null_key" if None in key_values else "conflicting_key")


def test_verification_detects_all_key_violation_types(odd_warehouse):
    tables = dict(odd_warehouse.snapshot())
    fact_df = tables["fact_delivery"]
    duplicate_df = fact_df.filter("order_id = 'o0'")
    invalid_keys_df = duplicate_df.withColumns(
        {"order_id": F.lit(None), "customer_sk": F.lit(-1)}
    )
    tables["fact_delivery"] = fact_df.union(duplicate_df).union(invalid_keys_df)
    with pytest.raises(ConstraintError) as exc_info:
        enforce(find_key_violations(tables, "fact_delivery"))
    violations = [
        "required columns",
        "unique delivery_sk",
        "unique order_id",
        "foreign customer_sk",
    ]
    assert exc_info.value.violations == {
        f"fact_delivery: {constraint}": 1 for constraint in violations
    }


def test_table_that_fails_verification_is_not_published(warehouse, tmp_path):
    load_raw(
        warehouse, tmp_path / "sources", raw_payments=[("o", 1, "a"), ("o", 2, "b")]
    )
    build_dimension = catalog.DEFINITIONS["dim_payment_type"]

    def build_with_duplicate_keys(tables):
        return build_dimension(tables).withColumn("payment_type_sk", F.lit(1))

    with patch.dict(
        catalog.DEFINITIONS, dim_payment_type=build_with_duplicate_keys
    ), pytest.raises(ConstraintError):
        with warehouse.commit() as commit:
            store_star(commit, ["dim_payment_type"])
    assert "dim_payment_type" not in warehouse.snapshot()


def test_quality_gate_publishes_valid_data_and_preserves_it_after_invalid_load(
    warehouse, tmp_path
):
    order, item = ("o", "c", "created"), ("o", 1)
    load_raw(warehouse, tmp_path / "sound", raw_orders=[order], raw_order_items=[item])
    assert (
        collect_values(gate.publish_if_valid(warehouse), "can_publish") == [True] * 17
    )
    published_versions = warehouse.snapshot().versions(STAR_TABLES)
    assert len(published_versions) == len(STAR_TABLES)

    load_raw(
        warehouse, tmp_path / "flawed", raw_orders=[order], raw_order_items=[item, item]
    )
    report_df = gate.publish_if_valid(warehouse)
    assert collect_rows(report_df.filter("violating_rows > 0")) == [
        ("stg_order_items", "unique", 2, False)
    ]
    assert warehouse.snapshot().versions(STAR_TABLES) == published_versions
    assert collect_values(read_run_log(warehouse), "failure_kind") == [
        None,
        "constraint",
    ]


def test_check_results_of_previous_runs_are_retained_but_not_returned(
    warehouse, odd_warehouse
):
    with warehouse.commit() as commit:
        for name, table in odd_warehouse.snapshot().tables.items():
            commit.link(name, f"{odd_warehouse.root}/{table.folders[0]}", table.columns)
    first_run_ids, second_run_ids = (
        collect_values(checks.log_results(warehouse), "run_id") for _ in range(2)
    )
    assert (
        len(first_run_ids) == len(second_run_ids) == 14
        and first_run_ids != second_run_ids
    )
    assert collect_values(warehouse.table(checks.RESULTS_TABLE), "run_id") == sorted(
        first_run_ids + second_run_ids
    )
