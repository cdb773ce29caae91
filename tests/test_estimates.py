"""Compare sketch estimates, clusters and geometric medians with exact reference results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from stallhouse.analytics.delivery import approx_delivery_percentiles
from stallhouse.analytics.locations import zip_median_location
from stallhouse.analytics.orders import approx_distinct_sales_rollup
from stallhouse.analytics.reviews import review_order_clusters
from tests.brute_force import find_components, min_total_distance, total_distance
from tests.support import (
    collect_by_key,
    get_data_folder,
    collect_rows,
    run_duckdb_sql,
    run_reference_query,
)


@pytest.fixture(params=["odd", "sf0.1"])
def folder(request, odd_sources):
    return odd_sources if request.param == "odd" else get_data_folder(request.param)


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    approx_rows = collect_rows(approx_distinct_sales_rollup(spark, folder))
    exact_rows = collect_rows(
        run_reference_query("exact_distinct_sales_rollup", folder)
    )
    assert [row[:5] for row in approx_rows] == [row[:5] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        for estimate, count in zip(approx_row[5:], exact_row[5:], strict=True):
            assert abs(estimate - count) <= (max(0.05 * count, 3) if count else 0)


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    states = collect_by_key(
        run_reference_query("dim_customer", folder), "customer_id", "customer_state"
    )
    orders = collect_rows(
        run_reference_query("fact_delivery", folder), "delivery_days", "customer_id"
    )
    days_by_state = group_by_key(
        (states.get(customer), days) for days, customer in orders if days is not None
    )
    rows = collect_rows(approx_delivery_percentiles(spark, folder))
    assert {row[0]: row[1] for row in rows} == {
        state: len(days_by_state[state]) for state in days_by_state
    }
    for state, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(days_by_state[state], estimate) + 1
            max_rank = bisect_right(days_by_state[state], estimate)
            tolerance = 0.002 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_order_clusters_match_connected_components_of_shared_reviews(spark, folder):
    orders_by_review = group_by_key(
        collect_rows(
            run_reference_query("fact_review", folder), "review_id", "order_id"
        )
    )
    edges = [
        (orders[0], other) for orders in orders_by_review.values() for other in orders
    ]
    reviews_by_first_order = group_by_key(
        (orders[0], review) for review, orders in orders_by_review.items()
    )
    expected = [
        (
            order,
            min(cluster),
            len(cluster),
            sum(len(reviews_by_first_order[member]) for member in cluster),
        )
        for cluster in find_components(edges)
        for order in cluster
        if len(cluster) > 1
    ]
    assert expected
    assert collect_rows(review_order_clusters(spark, folder)) == sorted(expected)


def test_zip_medians_minimize_total_distance_within_tolerance(spark, folder):
    locations = collect_rows(
        run_duckdb_sql("SELECT DISTINCT #1, #2, #3 FROM raw_geolocation", folder)
    )
    points = group_by_key(
        (location[0], location[1:]) for location in locations if None not in location
    )
    rows = collect_rows(zip_median_location(spark, folder))
    assert {row[0]: row[1] for row in rows} == {
        prefix: len(points[prefix]) for prefix in points
    }
    for prefix, _, latitude, longitude, distance in rows:
        assert distance == pytest.approx(
            total_distance(points[prefix], (latitude, longitude))
        )
        assert distance <= min_total_distance(points[prefix]) * 1.001 + 1e-6
