"""Check dimensions, facts, marts and measures against hand-computed results on small inputs."""

import hashlib
from datetime import date
from decimal import Decimal

from stallhouse.reporting.measures import View
from tests.support import collect_by_key, build_model, collect_rows


def order(order_id, is_late=False, bought="2018-05-06", customer_id="c"):
    delivered_date = "2018-05-20" if is_late else "2018-05-08"
    return (
        order_id,
        customer_id,
        "delivered",
        bought,
        None,
        None,
        delivered_date,
        "2018-05-10",
    )


def items(*sales):
    """Build order item rows from (order, seller, price[, product]) tuples, with freight of 1."""
    return [
        (order_id, item_id, product[0] if product else "p", seller, None, price, 1)
        for item_id, (order_id, seller, price, *product) in enumerate(sales)
    ]


def test_dim_date_contains_only_observed_dates_with_padded_names(spark):
    dates_df = build_model(
        spark, raw_orders=[(None, None, None, "2018-05-06 23:59:59")]
    )["dim_date"]
    assert collect_rows(dates_df) == [
        (20180506, date(2018, 5, 6), 2018, 2, 5, "May      ", 6, 7, "Sunday   ", True)
    ]


def test_product_valid_from_is_first_sale_date_including_invalid_sales(spark):
    products_df = build_model(
        spark,
        raw_products=[("p", "toys"), ("never sold", "toys")],
        raw_orders=[order("early", bought="2018-01-02"), order("later")],
        raw_order_items=items(("early", "s", -1), ("later", "s", 1)),
    )["dim_product"]
    digest = hashlib.md5(b"toys|Unknown|Unknown").hexdigest()
    columns = ("valid_from", "valid_to", "is_current", "record_hash")
    assert collect_by_key(products_df, "product_id", *columns) == {
        "p": (date(2018, 1, 2), date.max, True, digest),
        "never sold": (date(2016, 1, 1), date.max, True, digest),
    }


def test_seller_performance_segment_boundaries(spark):
    sales = [
        ("late" if i < late_count else "fine", f"{late_count} late", 2500)
        for late_count in (3, 4)
        for i in range(20)
    ]
    sales += [("fine", "refunded", 10_000), ("fine", "refunded", "-0.01")]
    sales += [("fine", "unpriced", None)]
    expected = {
        "3 late": "Top Seller",
        "4 late": "Standard Seller",
        "refunded": "Low Volume Seller",
        "unpriced": "No Sales",
    }
    sellers_df = build_model(
        spark,
        raw_sellers=[(seller,) for seller in expected],
        raw_orders=[order("late", is_late=True), order("fine")],
        raw_order_items=items(*sales),
    )["dim_seller"]
    assert (
        collect_by_key(sellers_df, "seller_id", "seller_performance_segment")
        == expected
    )


def test_facts_retain_orphan_items_and_orders_without_items(spark):
    model = build_model(
        spark, raw_orders=[order("empty")], raw_order_items=items(("lost", "s", 5))
    )
    item_columns = (
        "price",
        "customer_sk",
        "seller_sk",
        "order_purchase_date_sk",
        "is_late_delivery",
    )
    total_columns = (
        "item_count",
        "seller_count",
        "total_order_value",
        "total_freight_value",
    )
    assert collect_rows(model["fact_order_item"], *item_columns) == [
        (5, None, None, None, None)
    ]
    assert collect_rows(model["fact_delivery"], *total_columns) == [(0, 0, 0, 0)]


def test_free_items_have_null_freight_ratio_and_max_prices_do_not_overflow(spark):
    max_price = Decimal("9999999999999999.99")
    sales = items(
        ("free", "s", 0), ("dear", "s", max_price), ("dearer", "s", max_price)
    )
    model = build_model(spark, raw_orders=[order("free")], raw_order_items=sales)
    columns = ("total_revenue", "avg_item_price", "freight_to_revenue_ratio")
    assert collect_by_key(model["mart_sales_performance"], "month_name", *columns) == {
        "May": (0, 0, None),
        None: (2 * max_price, max_price, 0),
    }


def test_rates_per_distinct_order_can_exceed_one(spark):
    reviews = [("r1", "o", 1), ("r2", "o", 1)]
    model = build_model(
        spark, raw_orders=[order("o", is_late=True)], raw_reviews=reviews
    )
    columns = (
        "review_count",
        "reviewed_order_count",
        "late_delivery_rate_for_reviewed_orders",
    )
    assert collect_rows(model["mart_customer_satisfaction"], *columns) == [(2, 1, 2)]


def test_scorecard_ranks_sellers_without_sales_first_and_good_segment_overrides_lateness(
    spark,
):
    expected = {
        "idle": (1, None, "Standard"),
        "invalid only": (1, 0, "Standard"),
        "large": (3, 0, "Excellent"),
        "always late": (4, 2, "Good"),
        "disliked": (5, 1, "Needs Attention"),
        "tied": (5, 0, "Standard"),
        "smallest": (7, 0, "Standard"),
    }
    prices = {"invalid only": -1, "large": 50_000, "tied": 5, "smallest": 0}
    sales = [("late", "always late", 10_000), ("poor", "disliked", 5)]
    scorecard_df = build_model(
        spark,
        raw_sellers=[(seller,) for seller in expected],
        raw_orders=[order("late", is_late=True), order("poor")],
        raw_order_items=items(*sales, *(("unknown", *sale) for sale in prices.items())),
        raw_reviews=[("r1", "late", 3), ("r2", "late", 4), ("r3", "poor", 2)],
    )["mart_seller_scorecard"]
    columns = ("revenue_rank", "review_count", "seller_scorecard_segment")
    assert collect_by_key(scorecard_df, "seller_id", *columns) == expected


def test_multi_order_review_counts_once_per_seller(spark):
    orders_by_review = {"r1": "abc", "r2": "ab", "r3": "bc", "r4": "d", "r5": "ad"}
    sellers = ["a", "c", "ab", "bc", "cd", "bcd", "abcd"]
    sales = [(order_id, seller, 1) for seller in sellers for order_id in seller]
    scorecard_df = build_model(
        spark,
        raw_sellers=[(seller,) for seller in sellers],
        raw_order_items=items(*sales),
        raw_reviews=[
            (review, order_id, 5)
            for review in orders_by_review
            for order_id in orders_by_review[review]
        ]
        * 2,
    )["mart_seller_scorecard"]
    assert collect_by_key(scorecard_df, "seller_id", "review_count") == {
        seller: sum(
            bool(set(seller) & set(order_ids))
            for order_ids in orders_by_review.values()
        )
        for seller in sellers
    }


def test_two_category_order_counts_twice_in_dashboard_and_once_in_cube(spark):
    model = build_model(
        spark,
        raw_products=[("p", "toys"), ("q", "books")],
        raw_order_items=items(("o", "s", 10, "p"), ("o", "s", 10, "q")),
    )
    assert collect_rows(
        View("sales").table(model), "total_orders", "average_order_value"
    ) == [(2, 10)]
    grand_total_df = model["mart_olap_sales_cube"].filter("grouping_level = 7")
    assert collect_rows(grand_total_df, "order_count", "total_revenue") == [(1, 20)]
