"""Compare queries with their reference SQL, reading from both source files and the warehouse."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stallhouse.index import REPORTS, TRIALS
from stallhouse.plain_sql import load_statements
from tests.support import assert_matches_sql, get_data_folder

STATEMENTS = load_statements()
QUERIES = REPORTS | TRIALS
QUERIES_WITH_SQL = [name for name in QUERIES if name in STATEMENTS]

# These queries also read the update feeds, which are only available in a warehouse after a merge.
FEED_DEPENDENT_QUERIES = ("scd2_item_lookup_as_of", "sales_by_historic_category")
WAREHOUSE_REPORTS = [
    name
    for name in QUERIES_WITH_SQL
    if name in REPORTS and name not in FEED_DEPENDENT_QUERIES
]


@pytest.fixture(scope="class")
def results(spark, request):
    """Run the class's selected queries concurrently, since a single query leaves cores idle."""
    source = request.getfixturevalue(request.cls.reads)
    folder = source if isinstance(source, str) else source.root

    def run_query(name):
        return QUERIES[name](spark, folder).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        params["name"]: pool.submit(run_query, params["name"])
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


class TestFromOddSources:
    reads = "odd_sources"

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query(self, results, odd_sources, name):
        result_table = results[name].result()
        assert result_table.num_rows > 0
        assert_matches_sql(result_table, STATEMENTS[name], odd_sources)


class TestFromEmptySources:
    reads = "empty_sources"

    @pytest.mark.parametrize("name", QUERIES)
    def test_query(self, results, empty_sources, name):
        if name in STATEMENTS:
            assert_matches_sql(results[name].result(), STATEMENTS[name], empty_sources)
        elif name == "warehouse_catch_up":
            assert results[name].result()["row_count"].to_pylist() == [0] * 31
        else:
            assert results[name].result().num_rows == 0


class TestFromOddWarehouse:
    reads = "odd_warehouse"

    @pytest.mark.parametrize("name", WAREHOUSE_REPORTS)
    def test_query(self, results, odd_sources, name):
        assert_matches_sql(results[name].result(), STATEMENTS[name], odd_sources)


class TestFromSharedWarehouse:
    reads = "shared_warehouse"

    @pytest.mark.parametrize("name", WAREHOUSE_REPORTS)
    def test_query(self, results, name):
        assert_matches_sql(
            results[name].result(), STATEMENTS[name], get_data_folder("sf0.1")
        )


def test_only_queries_with_dedicated_tests_lack_reference_sql():
    assert QUERIES.keys() - STATEMENTS.keys() == {
        "approx_delivery_percentiles",
        "approx_distinct_sales_rollup",
        "dashboard_slicers",
        "delivery_days_estimate",
        "late_delivery_risk",
        "mart_restatements",
        "review_comment_sentiment",
        "review_order_clusters",
        "scd2_seller_reload",
        "seller_clusters",
        "warehouse_catch_up",
        "zip_median_location",
    }
