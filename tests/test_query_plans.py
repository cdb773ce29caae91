"""Tests for query plan properties that only affect performance at scale."""

import re

import pytest

from stallhouse.index import REPORTS
from stallhouse.model.catalog import DEFINITIONS, Model, open_model
from stallhouse.model.scorecard import seller_figures
from stallhouse.session import settings
from stallhouse.sources.queries import csv_read_reviews
from tests.support import (
    SMALL_PARTITIONS_CONF,
    get_final_plan,
    build_model,
    get_initial_plan,
    collect_rows,
    shuffles,
)

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_plans_have_no_python_udfs_cross_joins_or_unbounded_broadcasts(
    spark, odd_sources
):
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        tables = open_model(spark, odd_sources)
        plans = {name: get_initial_plan(tables[name]) for name in DEFINITIONS}
        plans["seller_figures"] = get_initial_plan(seller_figures(tables))
    for name, plan in plans.items():
        assert not re.search("Python|Arrow|CartesianProduct|NestedLoop", plan), name
        # The only exception is the fixed-size table of bucket offsets used for ranking.
        expected_count = 1 if name == "mart_seller_scorecard" else 0
        assert (
            plan.count("BroadcastExchange")
            == plan.count("SinglePartition")
            == expected_count
        ), name


@pytest.mark.parametrize("name", ["stg_order_items", "stg_payments", "stg_reviews"])
def test_row_preserving_staging_tables_do_not_shuffle(spark, odd_sources, name):
    assert "Exchange" not in get_initial_plan(open_model(spark, odd_sources)[name])


def test_marts_prune_review_comment_columns(spark, odd_sources):
    assert "review_comment" not in get_initial_plan(
        seller_figures(open_model(spark, odd_sources))
    )
    assert "review_comment" not in get_initial_plan(
        REPORTS["satisfaction_overview"](spark, odd_sources)
    )


def test_warehouse_scorecard_stays_within_shuffle_limit(spark, odd_warehouse):
    with settings(spark, NO_AUTO_BROADCAST_CONF), shuffles(spark) as shuffle_writes:
        Model(odd_warehouse.snapshot()).derive("mart_seller_scorecard").collect()
    assert 0 < len(shuffle_writes) <= 25


def test_warehouse_scorecard_does_not_join_customers_or_products(odd_warehouse):
    files = seller_figures(Model(odd_warehouse.snapshot())).inputFiles()
    tables = {
        re.search(r"/((?:dim|fact|stg|raw)_\w+)", path).group(1) for path in files
    }
    assert tables == {"dim_seller", "fact_order_item", "fact_review"}


def test_year_filter_prunes_partitions(spark, odd_warehouse):
    plan = get_initial_plan(
        REPORTS["olap_geography_drilldown"](spark, odd_warehouse.root)
    )
    assert re.search(r"PartitionFilters: \[[^\]]*purchase_year#\d+ = 2018", plan)


def test_target_table_filter_is_pushed_down(spark, odd_sources):
    plan = get_initial_plan(csv_read_reviews(spark, odd_sources))
    assert "EqualTo(target_table,raw_reviews)" in plan and "Exchange" not in plan


def test_top_sellers_avoids_global_sort(spark, odd_warehouse):
    plan = get_final_plan(REPORTS["top_sellers"](spark, odd_warehouse.root))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def build_synthetic_model(spark, num_rows, **exprs_by_table):
    """Build a model, generating each given source table from SQL expressions over `num_rows` IDs."""
    tables = dict(build_model(spark))
    for name, expressions in exprs_by_table.items():
        df = spark.range(num_rows).selectExpr(*expressions)
        tables[name] = tables[name].unionByName(df, allowMissingColumns=True)
    return Model(tables)


@pytest.mark.parametrize("hot_orders", [1, 2, 10])
def test_hot_orders_do_not_cause_seller_review_join_explosion(spark, hot_orders):
    """Joining sellers directly to reviews would produce ten billion rows per hot order."""
    hot_keys_sql = ", ".join(f"'hot {i}'" for i in range(hot_orders))
    num_rows = 100_000
    order_id_expr = f"explode(array({hot_keys_sql}, STRING(id))) AS order_id"
    tables = build_synthetic_model(
        spark,
        num_rows,
        raw_sellers=["STRING(id) AS seller_id"],
        raw_order_items=[
            order_id_expr,
            "INT(id) AS order_item_id",
            "STRING(id) AS seller_id",
        ],
        raw_reviews=[order_id_expr, "STRING(id) AS review_id"],
    )
    counts_df = tables["mart_seller_scorecard"].groupBy("review_count").count()
    assert collect_rows(counts_df) == [(num_rows, num_rows)]


def test_sales_mart_uses_skew_joins_for_all_hot_keys(spark):
    def build_id_exprs(*names):
        return [f"md5(STRING(id)) AS {name}_id" for name in names]

    def build_skewed_id_exprs(*names):
        return [f"md5(STRING(if(id % 3 = 0, 0, id))) AS {name}_id" for name in names]

    amount_exprs = [
        f"CAST(id AS DECIMAL(18, 2)) AS {name}" for name in ("price", "freight_value")
    ]
    item_id_expr = "INT(id) AS order_item_id"
    tables = build_synthetic_model(
        spark,
        60_000,
        raw_order_items=[
            *build_skewed_id_exprs("order", "product", "seller"),
            item_id_expr,
            *amount_exprs,
        ],
        raw_orders=[*build_id_exprs("order"), *build_skewed_id_exprs("customer")],
        raw_customers=build_id_exprs("customer"),
        raw_products=build_id_exprs("product"),
        raw_sellers=build_id_exprs("seller"),
    )
    coalesce_conf = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "200k"}
    with settings(spark, SMALL_PARTITIONS_CONF | coalesce_conf):
        plan = get_final_plan(tables["mart_sales_performance"])
    skew_join_keys = set(re.findall(r"\(skew=true\) \[(\w+)_id", plan))
    assert skew_join_keys == {"order", "customer", "product", "seller"}
