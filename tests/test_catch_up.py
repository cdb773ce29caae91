"""Tests for incremental loads, compared with reference SQL over independently merged sources."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from stallhouse.model.catalog import MARTS
from stallhouse.model.star import DIMENSIONS
from stallhouse.plans import build, summaries
from stallhouse.plans.catch_up import run_incremental_load
from stallhouse.plans.raw_load import link_raw_layer
from stallhouse.plans.trials import scd2_seller_reload
from stallhouse.plans.upserts import RAW_KEYS, UNMERGED_RECORDS_TABLE
from stallhouse.quality.restatements import find_restatements
from stallhouse.sources.parquet import SourceFolder
from stallhouse.sources.schemas import RAW_TABLES
from stallhouse.storage.audit import read_run_log
from stallhouse.storage.warehouse import Warehouse
from tests.odd_rows import DELIVERY_DAYS
from tests.support import (
    assert_same_rows,
    collect_by_key,
    build_landing_records,
    create_source_df,
    collect_rows,
    create_source_table,
    run_reference_query,
    stopped_while_writing,
    collect_values,
    write_sources,
)


@pytest.fixture(scope="module")
def merged_sources(odd_sources, tmp_path_factory):
    """Map each batch date to a folder of raw tables with all batches through that date merged."""
    tables = {
        name: pq.read_table(f"{odd_sources}/{name}.parquet").to_pylist()
        for name in RAW_TABLES
    }
    records = (
        run_reference_query("checked_records", odd_sources)
        .sort_by("record_id")
        .to_pylist()
    )
    folders = {}
    for batch_date in DELIVERY_DAYS:
        for record in records:
            if record["batch_date"] == batch_date and record["reject_reason"] is None:
                name = record["target_table"]
                (row,) = create_source_table(
                    name, [cast_fields(name, record["v"])]
                ).to_pylist()
                if (key_columns := RAW_KEYS.get(name)) is None:
                    tables[name].append(row)
                elif all(row[column] is not None for column in key_columns):
                    unmatched_rows = [
                        old
                        for old in tables[name]
                        if any(old[c] != row[c] for c in key_columns)
                    ]
                    tables[name] = [*unmatched_rows, row]
        folders[batch_date] = write_sources(tmp_path_factory.mktemp("merged"), **tables)
    return folders


def cast_fields(table, raw_values):
    data_types = RAW_TABLES[table].values()
    return [
        int(value) if value and "int" in data_type else value
        for value, data_type in zip(raw_values, data_types)
    ]


@pytest.fixture(scope="module")
def loads(spark, odd_sources, tmp_path_factory):
    """Return a warehouse and its snapshots before and after a failed, then retried, incremental load."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    link_raw_layer(warehouse, odd_sources)
    build.build(warehouse)
    before = warehouse.snapshot()
    landing_df = SourceFolder(spark, odd_sources)["landing_records"]
    with stopped_while_writing("dim_customer"):
        run_incremental_load(warehouse, landing_df)
    assert warehouse.snapshot().versions(DIMENSIONS) == before.versions(DIMENSIONS)
    run_incremental_load(warehouse, landing_df)
    return warehouse, before, warehouse.snapshot()


def compute_reference_versions(dimension, key, folders):
    """Return SCD2 (key, valid_from, hash) rows by rebuilding the dimension per (date, folder)."""
    histories = {}
    for batch_date, folder in folders:
        for member, valid_from, record_hash in collect_rows(
            run_reference_query(dimension, folder), key, "valid_from", "record_hash"
        ):
            history = histories.setdefault(member, {valid_from: record_hash})
            if history[max(history)] != record_hash:
                history[max(batch_date, *history)] = record_hash
    return sorted(
        (member, *version)
        for member in histories
        for version in histories[member].items()
    )


@pytest.mark.parametrize("mart", MARTS)
def test_marts_match_full_build_over_merged_sources(loads, merged_sources, mart):
    expected = run_reference_query(mart, merged_sources[DELIVERY_DAYS[-1]])
    assert_same_rows(loads[2][mart].drop("seller_sk"), expected)


@pytest.mark.parametrize("member", ["product", "seller"])
def test_scd2_versions_changed_members_and_preserves_surrogate_keys(
    loads, odd_sources, merged_sources, member
):
    (_, before, after), name, key = loads, f"dim_{member}", f"{member}_id"
    folders = [(date.min, odd_sources), max(merged_sources.items())]
    expected = compute_reference_versions(name, key, folders)
    assert collect_rows(after[name], key, "valid_from", "record_hash") == expected
    key_sets = [
        set(collect_rows(snapshot[name], f"{member}_sk", key, "valid_from"))
        for snapshot in (before, after)
    ]
    assert key_sets[0] < key_sets[1]


def test_summary_reports_row_counts_before_and_after_load(
    loads, odd_sources, merged_sources
):
    columns = ("rows_before", "row_count", "closed_versions")
    summary = collect_by_key(
        summaries.compare_layers(*loads[1:]), "table_name", *columns
    )
    folders = odd_sources, merged_sources[DELIVERY_DAYS[-1]]
    assert len(summary) == 31
    for name, (rows_before, rows_after, closed_versions) in summary.items():
        is_raw = name in RAW_TABLES
        expected_counts = [
            len(
                pq.read_table(f"{f}/{name}.parquet")
                if is_raw
                else run_reference_query(name, f)
            )
            for f in folders
        ]
        assert [
            rows_before,
            rows_after - (closed_versions or 0),
        ] == expected_counts, name
        assert bool(closed_versions) == (name in ("dim_product", "dim_seller"))


def test_restatements_list_exactly_the_mart_rows_that_differ(loads):
    expected = {}
    common_columns = ("year", "month", "customer_state", "customer_region")
    for mart in MARTS:
        group_column = "seller_id" if "seller" in mart else loads[1][mart].columns[5]
        old, new = (
            {
                (*map(row.get, common_columns), row[group_column]): row
                for row in snapshot[mart].toArrow().to_pylist()
            }
            for snapshot in loads[1:]
        )
        for key in old.keys() ^ new.keys():
            expected[mart, *key] = ("added" if key in new else "removed", None)
        for key in old.keys() & new.keys():
            if changed_columns := sorted(
                c for c in old[key].keys() - {"seller_sk"} if old[key][c] != new[key][c]
            ):
                expected[mart, *key] = ("changed", ",".join(changed_columns))
    assert {
        row[:6]: row[6:8] for row in collect_rows(find_restatements(*loads[1:]))
    } == expected
    assert {change_type for change_type, _ in expected.values()} == {
        "added",
        "removed",
        "changed",
    }


def test_only_tables_whose_inputs_changed_are_rebuilt(spark, loads, odd_sources):
    def load_and_get_rewritten_tables(landing_df):
        before = warehouse.snapshot().tables
        run_incremental_load(warehouse, landing_df)
        after = warehouse.snapshot().tables
        return {
            n for n in after if after[n] != before[n] and not n.startswith("quarantine")
        }

    warehouse = loads[0]
    assert (
        load_and_get_rewritten_tables(
            SourceFolder(spark, odd_sources)["landing_records"]
        )
        == set()
    )
    payment_df = create_source_df(
        spark,
        "landing_records",
        build_landing_records("2019-02-01", raw_payments=["o1,9,x,1,1"]),
    )
    assert load_and_get_rewritten_tables(payment_df) == {
        "raw_payments",
        "stg_payments",
        "dim_payment_type",
        "fact_payment",
    }
    assert collect_values(read_run_log(warehouse), "status") == [
        "FAILED",
        *["SUCCESS"] * 4,
    ]
    reasons = set(
        collect_values(warehouse.table(UNMERGED_RECORDS_TABLE), "reject_reason")
    )
    assert reasons == {"bad_value", "malformed", "null_key", "unknown_table"}


def test_seller_dimension_is_recomputed_after_each_batch(
    spark, odd_sources, merged_sources
):
    folders = [(date.min, odd_sources), *merged_sources.items()]
    versions = collect_rows(
        scd2_seller_reload(spark, odd_sources), "seller_id", "valid_from", "record_hash"
    )
    assert versions == compute_reference_versions("dim_seller", "seller_id", folders)
