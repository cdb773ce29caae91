"""End-to-end CLI tests, from CSV ingestion to report export."""

import pyarrow.parquet as pq
import pytest

from stallhouse.cli import main
from stallhouse.index import REPORTS
from tests.odd_rows import generate_edge_case_tables, write_extracts
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_reference_query,
    write_sources,
)


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_builds_warehouse_from_extracts_loads_batches_and_runs_queries(
    run, tmp_path, capsys
):
    tables = generate_edge_case_tables(seed=3)
    warehouse_path = tmp_path / "my warehouse"
    extracts = write_extracts(
        tmp_path / "extracts", tables, raw_orders="sales 2018.csv"
    )
    assert (
        run("refresh", extracts, warehouse_path, "--file", "raw_orders=sales 2018.csv")
        == 0
    )
    assert run("verify", warehouse_path) == 0

    assert (
        run("report", "top_categories", warehouse_path, "--out", tmp_path / "top") == 0
    )
    expected = run_reference_query(
        "top_categories", write_sources(tmp_path / "sources", **tables)
    )
    assert_same_rows(pq.read_table(tmp_path / "top"), expected)

    assert (
        run("slice", "delivery", warehouse_path, "--by", "year", "--where", "year=2017")
        == 0
    )
    output = capsys.readouterr().out
    assert "|2017|" in output and "|2018|" not in output

    (tmp_path / "week").mkdir()
    (tmp_path / "week" / "sellers_1.csv").write_text("header\ns0,1,Recife,PE\n")
    assert (
        run(
            "deliver",
            "append-strictly",
            tmp_path / "week",
            "2019-01-08",
            warehouse_path,
        )
        == 1
    )
    assert run("deliver", "merge", tmp_path / "week", "2019-01-08", warehouse_path) == 0
    statement = """
        SELECT seller_state FROM raw_sellers WHERE seller_id = 's0'
        UNION ALL SELECT failure_kind FROM audit_runs WHERE status = 'FAILED'
    """
    assert run("sql", warehouse_path, statement, "--out", tmp_path / "answer") == 0
    assert collect_rows(pq.read_table(tmp_path / "answer")) == [
        ("PE",),
        ("missing_file",),
    ]
    assert run("gate", warehouse_path) == 1


def test_change_feeds_and_snapshots_add_scd2_versions_to_linked_warehouse(
    run, warehouse, tmp_path
):
    sources = write_sources(
        tmp_path / "sources",
        raw_sellers=[("s", 1, "a", "SP")],
        raw_products=[("p", "toys")],
        seller_updates=[(1, "2018-01-01", "s", 2, "b", "BA")],
        product_updates=[(1, "2018-01-01", "p", "books", 7)],
    )
    extract = tmp_path / "sellers.csv"
    root = warehouse.root
    extract.write_text("header\ns,3,c,PR\n")
    for command in [
        ("link-raw", sources, root),
        ("build", root, "--step", "warehouse_core"),
        ("stream", "seller-history", sources, root),
        ("merge-snapshot", "sellers", extract, "2019-01-01", root),
        ("merge-updates", "products", sources, root),
        ("correct-products", sources, root),
        ("compact", root),
    ]:
        assert run(*command) == 0
    region_history = collect_rows(
        warehouse.table("dim_seller").selectExpr("year(valid_from)", "seller_region")
    )
    assert region_history == [(2016, "Southeast"), (2018, "Northeast"), (2019, "South")]
    assert collect_rows(warehouse.table("dim_product"), "product_name_length") == [
        (7,),
        (7,),
    ]


def test_help_describes_every_report(run, capsys):
    with pytest.raises(SystemExit):
        run("report", "--help")
    lines = capsys.readouterr().out.splitlines()
    documented_reports = {line.split()[0] for line in lines if line.endswith(".")}
    assert REPORTS.keys() <= documented_reports
