"""Tests for report slicers, drill-downs, previews and sort order."""

import json
from decimal import Decimal

import pytest

from stallhouse.index import REPORTS
from stallhouse.plain_sql import load_statements
from stallhouse.reporting.dashboard import SAVED_VIEWS, dashboard_slicers
from stallhouse.reporting.measures import View
from stallhouse.reporting.olap import olap_geography_drilldown
from stallhouse.reporting.reports import order_item_detail, payment_detail
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    build_model,
    collect_rows,
    run_reference_query,
)


def test_slicers_combine_and_match_nulls(odd_warehouse, odd_sources):
    slicers = {"year": [2018, None], "customer_region": ["Southeast", "Unknown"]}
    view = View(
        "sales", ["year", "month"], slicers, ["average_order_value"], drill=True
    )
    statement = f"""
        SELECT year, month, 2 - grouping(year) - grouping(month) AS depth,
            sum(total_revenue) / sum(order_count) AS average_order_value
        FROM ({load_statements()["mart_sales_performance"]})
        WHERE ifnull(year, 2018) = 2018 AND customer_region IN ('Southeast', 'Unknown')
        GROUP BY ROLLUP (year, month)
    """
    assert_matches_sql(view.table(odd_warehouse.snapshot()), statement, odd_sources)


def test_saved_views_match_dashboard_cards_and_charts(spark, odd_sources):
    rows = collect_rows(
        dashboard_slicers(spark, odd_sources), "view", "member", "measure", "value"
    )
    cells = {
        (view, *json.loads(member), measure): value
        for view, member, measure, value in rows
    }
    assert len(cells) == len(rows)
    assert {row[0] for row in rows} == SAVED_VIEWS.keys()

    (cards,) = run_reference_query("dashboard_refresh", odd_sources).to_pylist()
    for view, measure in [
        ("sales by geography", "average_order_value"),
        ("delivered orders over time", "late_orders"),
        ("seller segments by region", "avg_seller_review_score"),
    ]:
        assert float(cells[view, measure]) == pytest.approx(cards[measure])
    revenue = collect_by_key(
        run_reference_query("sales_by_region", odd_sources),
        "customer_region",
        "total_revenue",
    )
    for region, amount in revenue.items():
        assert cells["sales by geography", region, "total_revenue"] == amount


def test_large_totals_preserve_decimal_precision(spark):
    price = Decimal("9999999999999999.99")
    tables = build_model(spark, raw_order_items=[("o", 1, "p", "s", None, price, 1)])
    assert (
        collect_by_key(View("sales").cells(tables), "measure", "value")["total_revenue"]
        == price
    )


def test_empty_slice_returns_no_rows(spark, odd_warehouse):
    assert olap_geography_drilldown(spark, odd_warehouse.root, year=1999).isEmpty()


@pytest.mark.parametrize("detail", [order_item_detail, payment_detail])
def test_preview_returns_first_twenty_rows(spark, odd_warehouse, detail):
    preview_df = detail(spark, odd_warehouse.root, preview=True)
    assert (
        collect_rows(preview_df) == collect_rows(detail(spark, odd_warehouse.root))[:20]
    )


@pytest.mark.parametrize(
    "name, measure",
    [
        ("delivery_status_distribution", "order_count"),
        ("review_sentiment_distribution", "review_count"),
        ("payment_type_distribution", "payment_count"),
        ("delivery_time_by_status", "order_count"),
        ("delivery_overview", "order_count"),
        ("satisfaction_overview", "review_count"),
        ("sales_by_region", "total_revenue"),
        ("top_categories", "total_revenue"),
    ],
)
def test_summary_reports_are_sorted_descending(spark, odd_warehouse, name, measure):
    values = [
        row[measure] for row in REPORTS[name](spark, odd_warehouse.root).collect()
    ]
    assert values == sorted(values, reverse=True)
