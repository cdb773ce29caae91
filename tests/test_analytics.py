"""Tests for analytics and data quality queries on small inputs with hand-computed results."""

from decimal import Decimal

import pytest

from stallhouse.analytics.delivery import delay_score_regression
from stallhouse.analytics.fulfilment import late_delivery_causes, order_backlog_by_day
from stallhouse.analytics.orders import repeat_buyer_cohorts
from stallhouse.analytics.payments import payment_allocation
from stallhouse.analytics.sellers import seller_revenue_classes
from stallhouse.quality.queries import dq_revenue_bridge, dq_state_conflicts
from stallhouse.reporting.dashboard import kpi_category_growth
from tests.support import collect_by_key, collect_rows, write_sources


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_sources(tmp_path, **tables))


def format_may_date(day):
    return day and f"2018-05-{day:02}"


def order(order_id, bought, delivered, promised, shipped=None, status=None):
    """Build a `raw_orders` row with its dates given as days of May 2018."""
    milestones = (
        format_may_date(bought),
        None,
        format_may_date(shipped),
        format_may_date(delivered),
        format_may_date(promised),
    )
    return (order_id, order_id, status, *milestones)


def test_order_is_overdue_from_day_after_estimated_date_until_delivery(run):
    orders = [
        order("late", bought=1, delivered=9, promised=4),
        order("punctual", bought=1, delivered=3, promised=4),
        order("lost", bought=3, delivered=None, promised=6),
        order("called off", bought=2, delivered=None, promised=4, status="canceled"),
    ]
    backlog_df = run(order_backlog_by_day, raw_orders=orders)
    rows = collect_rows(
        backlog_df.selectExpr("day(day)", "open_orders", "overdue_orders")
    )
    assert rows == [(1, 2, 0), (3, 2, 0), (5, 2, 1), (7, 2, 2), (9, 1, 1)]


def test_delay_is_attributed_to_seller_only_if_latest_shipping_limit_is_missed(run):
    orders = [
        order(f"shipped {day}", 1, 20, 10, shipped=day) for day in (4, 5, 6, None)
    ]
    items = [
        (order_id, limit, "p", "s", format_may_date(limit))
        for order_id, *_ in orders
        for limit in (3, 5)
    ]
    causes_df = run(late_delivery_causes, raw_orders=orders, raw_order_items=items)
    assert collect_by_key(causes_df, "cause", "order_count", "avg_transit_days") == {
        "carrier": (2, 15.5),
        "seller": (1, 14),
        "unknown": (1, None),
    }


def test_regression_is_null_for_constant_delay(run):
    orders = [order(order_id, 1, 8, 7) for order_id in "abc"]
    reviews = [("r", order_id, score) for order_id, score in zip("abc", (1, 2, 4))]
    regression_df = run(delay_score_regression, raw_orders=orders, raw_reviews=reviews)
    assert collect_rows(regression_df, "order_count", "slope", "correlation") == [
        (3, None, None)
    ]


def test_cohorts_track_buyers_across_customer_ids(run):
    purchase_dates = {
        "a": "2017-12-31",
        "b": "2018-02-01",
        "c": "2018-02-09",
        "d": "2017-12-01",
    }
    cohorts_df = run(
        repeat_buyer_cohorts,
        raw_orders=[
            (order_id, order_id, None, day) for order_id, day in purchase_dates.items()
        ],
        raw_customers=[("a", "loyal"), ("b", "loyal"), ("c", "loyal"), ("d", "once")],
    )
    columns = ("buyer_count", "order_count", "retention_rate")
    assert collect_by_key(cohorts_df, "months_since", *columns) == {
        0: (2, 2, 1.0),
        2: (1, 2, 0.5),
    }


def test_sellers_with_equal_revenue_share_a_class(run):
    revenues = {"a": 70, "b": 10, "c": 10, "d": 5, "e": 4, "f": 1}
    classes_df = run(
        seller_revenue_classes,
        raw_sellers=[(seller,) for seller in revenues],
        raw_order_items=[
            (seller, 1, "p", seller, None, price, 0)
            for seller, price in revenues.items()
        ],
    )
    assert collect_by_key(classes_df, "seller_id", "revenue_class") == dict(
        zip("abcdef", "AAABCC")
    )


def test_growth_compares_with_calendar_month_not_previous_row(run):
    prices = {"2017-03-01": 10, "2018-01-01": 40, "2018-03-01": 20, "2018-04-01": 10}
    growth_df = run(
        kpi_category_growth,
        raw_orders=[(day, None, None, day) for day in prices],
        raw_order_items=[
            (day, 1, "p", "s", None, price, 0) for day, price in prices.items()
        ],
    )
    assert collect_rows(growth_df.drop("product_category_name_english")) == [
        (2017, 3, 10, 10, None, None),
        (2018, 1, 40, 40, None, None),
        (2018, 3, 20, 60, None, 1.0),
        (2018, 4, 10, 70, -0.5, None),
    ]


def test_revenue_bridge_classifies_every_row_exactly_once(run):
    rows = [(1, "s", 1, 0)] * 3 + [
        (2, "s", 10, 0),
        (2, "s", None, 0),
        (None, "s", 100, 0),
    ]
    rows += [(3, "s", -5, -5), (4, "s", 1000, None), (5, "stranger", 10_000, 0)]
    items = [
        ("o", item_id, "p", seller, None, *amounts)
        for item_id, seller, *amounts in rows
    ]
    bridge_df = run(dq_revenue_bridge, raw_sellers=[("s",)], raw_order_items=items)
    assert collect_by_key(bridge_df, "disposition", "row_count", "total_price") == {
        "reported": (1, 1),
        "repeat": (2, 2),
        "conflicting_key": (2, 10),
        "null_key": (1, 100),
        "invalid_price": (1, -5),
        "invalid_freight": (1, 1000),
        "unknown_seller": (1, 10_000),
    }


def test_state_conflict_requires_clear_majority_of_valid_states(run):
    states_by_prefix = {1: ["sp", "SP ", "RJ", "XX", "XX", "XX"], 2: ["SP", "RJ"]}
    geolocations = [
        (prefix, 0, 0, None, state)
        for prefix in states_by_prefix
        for state in states_by_prefix[prefix]
    ]
    addresses = {
        "right": (1, "SP"),
        "wrong": (1, "RJ"),
        "blank": (1, None),
        "tie": (2, "BA"),
    }
    sellers = [
        (seller, prefix, None, state) for seller, (prefix, state) in addresses.items()
    ]
    conflicts_df = run(
        dq_state_conflicts, raw_geolocation=geolocations, raw_sellers=sellers
    )
    assert collect_by_key(conflicts_df, "party_id", "likely_state") == {
        "wrong": "SP",
        "blank": "SP",
    }


def test_payment_allocation_is_exact_to_the_cent_for_edge_cases(run):
    max_amount = Decimal("9999999999999999.99")
    item_ids = (-70_000, 5, 2**31 - 1)
    prices = {"thirds": 1, "free": 0, "dear": max_amount}
    items = [
        (order_id, item_id, "p", "s", None, prices[order_id], 0)
        for order_id in prices
        for item_id in item_ids
    ]
    payment_values = {"thirds": 1, "free": "0.02", "dear": max_amount, "no items": 7}
    payments = [
        (order_id, 1, "voucher", 1, value) for order_id, value in payment_values.items()
    ]
    allocation_df = run(
        payment_allocation, raw_order_items=items, raw_payments=payments
    )
    rows = collect_rows(allocation_df, "order_id", "order_item_id", "allocated_value")
    assert [str(value) for *_, value in rows] == [
        *["3333333333333333.33"] * 3,
        *("0.01", "0.00", "0.01", "7.00", "0.33", "0.34", "0.33"),
    ]
