"""Tests for the shuffle and write volume of warehouse jobs, using synthetic data."""

import hashlib
import re
from pathlib import Path
from unittest.mock import Mock, patch
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from stallhouse.model.catalog import DEFINITIONS, open_model
from stallhouse.operators import constraints, grouping, keys, packing, sieve
from stallhouse.plans import build, trials
from stallhouse.plans.star_load import store_star
from stallhouse.quality.queries import check_marts
from stallhouse.reporting import dashboard
from stallhouse.session import materialize, scratch_folder, settings
from tests.support import (
    assert_same_rows,
    load_raw,
    get_initial_plan,
    shuffles,
    run_reference_query,
    collect_values,
    write_sources,
)

ITEM_COUNT = 20_000
MART_FACT_TABLES = ["fact_order_item", "fact_review", "fact_delivery"]
NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_synthetic_id(prefix, value):
    return hashlib.md5(f"{prefix}{value}".encode()).hexdigest()


@pytest.fixture
def shop(warehouse, tmp_path):
    """Load a raw layer of `ITEM_COUNT` orders, each with one customer, item and review."""
    orders, customers, reviews, products, sellers = (
        [make_synthetic_id(prefix, index % cardinality) for index in range(ITEM_COUNT)]
        for prefix, cardinality in {
            "o": ITEM_COUNT,
            "c": ITEM_COUNT,
            "r": ITEM_COUNT,
            "p": 2000,
            "s": 200,
        }.items()
    )
    order_items = zip(orders, products, sellers)
    load_raw(
        warehouse,
        tmp_path / "shop",
        raw_orders=[
            (*ids, "delivered", "2018-01-05") for ids in zip(orders, customers)
        ],
        raw_customers=[
            (customer, make_synthetic_id("person", customer)) for customer in customers
        ],
        raw_order_items=[
            (order, 1, *ids, "2018-01-09", 5, 1) for order, *ids in order_items
        ],
        raw_reviews=[(*ids, 4) for ids in zip(reviews, orders)],
        raw_products=[(product,) for product in sorted(set(products))],
        raw_sellers=[(seller,) for seller in sorted(set(sellers))],
    )
    return warehouse


def measure_shuffle_bytes_per_item(warehouse, run_step, *args):
    """Run a step with auto-broadcast disabled and return shuffle bytes divided by `ITEM_COUNT`."""
    spark = warehouse.spark
    with settings(spark, NO_AUTO_BROADCAST_CONF), shuffles(
        spark, "bytesWritten"
    ) as shuffle_bytes:
        with warehouse.commit() as commit:
            run_step(commit, *args)
    return sum(shuffle_bytes) / ITEM_COUNT


@pytest.fixture
def rows_compared_by(spark, tmp_path, monkeypatch):
    """Return a function counting the rows a query groups by key, given 50 items plus a duplicate."""
    items = [("o", n, "p", "s", "2018-01-09", 5, 1) for n in [*range(50), 0]]
    folder = write_sources(tmp_path, raw_order_items=items)
    row_counts = []
    original_key_variants = keys.key_variants

    def key_variants_spy(df, *args):
        row_counts.append(df.count())
        return original_key_variants(df, *args)

    def count_compared_rows(query):
        query(spark, folder)
        return sum(row_counts)

    monkeypatch.setattr(keys, "key_variants", key_variants_spy)
    return count_compared_rows


@pytest.mark.parametrize("words", [1, sieve.WORDS])
def test_key_validity_split_is_exact_regardless_of_prefilter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = spark.range(900).selectExpr(
        "nullif(id % 700, 5) AS k", "nullif(id % 2, 1) AS a", "if(id < 800, 0, id) AS b"
    )
    expected_df = keys.get_conflict_free_rows(df, ["k"])
    with scratch_folder(spark) as scratch:
        valid_df, quarantined_df = keys.split_by_key_validity(df, ["k"], scratch)
        assert_same_rows(valid_df, expected_df)
        assert_same_rows(
            quarantined_df, keys.get_quarantined_rows(df, expected_df, ["k"])
        )


def test_load_does_not_shuffle_rows_with_unique_keys(spark, tmp_path):
    customers = [
        (make_synthetic_id("c", n), make_synthetic_id("person", n))
        for n in [*range(ITEM_COUNT), 0]
    ]
    with shuffles(spark, "bytesWritten") as shuffle_bytes:
        loaded_df = trials.dim_customer(
            spark, write_sources(tmp_path, raw_customers=customers)
        )
    assert loaded_df.count() == ITEM_COUNT
    assert sum(shuffle_bytes) < 20 * ITEM_COUNT


def test_stored_ids_are_smaller_than_their_hex_strings(spark, warehouse):
    ids_df = spark.range(0, ITEM_COUNT, 1, 1).selectExpr("md5(STRING(id)) AS order_id")
    with warehouse.commit() as commit:
        for df in (commit.replace("stg_orders", ids_df), materialize(ids_df)):
            file_sizes = [
                Path(urlparse(uri).path).stat().st_size for uri in df.inputFiles()
            ]
            assert 0 < sum(file_sizes) < 24 * ITEM_COUNT


def test_order_item_fact_does_not_shuffle_unneeded_columns(spark, odd_sources):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_initial_plan(open_model(spark, odd_sources)["fact_order_item"])
    shuffled_columns = " ".join(
        re.findall(r"\) Exchange\nInput (.*order_item_id.*)", plan)
    )
    assert "product_id" in shuffled_columns
    assert not re.search("customer_id|order_status#|item_total_value", shuffled_columns)


def test_dashboard_refresh_compares_only_duplicate_keys(rows_compared_by):
    assert rows_compared_by(dashboard.dashboard_refresh) == 2


def test_monthly_sales_refresh_compares_only_duplicate_keys(rows_compared_by):
    assert rows_compared_by(trials.mart_sales_incremental) == 2


def test_merge_on_read_shuffles_only_upserted_rows(spark, warehouse):
    def create_orders_df(count, status):
        return spark.range(count).selectExpr(
            "STRING(id) AS order_id", f"'{status}' AS status"
        )

    with warehouse.commit() as commit:
        commit.replace("raw_orders", create_orders_df(ITEM_COUNT, "old"))
        commit.upsert("raw_orders", create_orders_df(100, "new"), ["order_id"])
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, no_broadcast_conf), shuffles(spark) as shuffle_records:
        status_counts = dict(
            warehouse.table("raw_orders").groupBy("status").count().collect()
        )
    assert status_counts == {"old": ITEM_COUNT - 100, "new": 100}
    assert sum(shuffle_records) < 1000


def test_dashboard_slicers_compare_only_duplicate_keys(rows_compared_by):
    assert rows_compared_by(dashboard.dashboard_slicers) == 2


def test_mart_reconciliation_compares_only_duplicate_keys(rows_compared_by):
    assert rows_compared_by(check_marts) == 2


def test_packed_ids_of_any_format_stay_distinct_and_round_trip(spark):
    ids = [
        None,
        "",
        "0",
        "00",
        "ab",
        "AB",
        "abc",
        "0abc",
        "ab\n",
        " ab ",
        "6162",
        "\0",
        "é",
    ]
    df = spark.createDataFrame(list(enumerate(ids)), "item_id int, order_id string")
    packed_df = packing.pack_ids(packing.pack_ids(df))
    assert packed_df.select("order_id").distinct().count() == len(ids)
    assert_same_rows(packing.unpack_ids(packed_df), df)


def test_reload_shuffles_ids_in_fewer_bytes_than_their_hex_strings(shop):
    table_names = ["dim_customer", "fact_review", "fact_delivery"]
    with shop.commit() as commit:
        store_star(commit, table_names[:1], verify=False)
    assert measure_shuffle_bytes_per_item(shop, store_star, table_names, False) < 430
    assert [shop.table(name).count() for name in table_names] == [ITEM_COUNT] * 3


@pytest.mark.parametrize("words", [1, sieve.WORDS])
def test_deduplication_is_exact_regardless_of_prefilter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = spark.range(900).selectExpr(
        "nullif(id % 700, 5) AS k", "if(id < 800, NULL, id) AS a"
    )
    with scratch_folder(spark) as scratch:
        assert_same_rows(keys.deduplicate_rows(df, ["k"], scratch), df.distinct())


def test_staging_does_not_shuffle_rows_with_unique_keys(shop):
    table_names = ["stg_customers", "stg_orders"]
    assert measure_shuffle_bytes_per_item(shop, build.store_tables, table_names) < 40
    assert [shop.table(name).count() for name in table_names] == [ITEM_COUNT] * 2


def test_facts_reuse_order_customer_join_until_inputs_change(warehouse, tmp_path):
    def load_and_stage_orders(year):
        tables = {
            "raw_orders": [("o", "c", "created", f"{year}-01-05")],
            "raw_reviews": [("r", "o")],
        }
        load_raw(warehouse, tmp_path / str(year), **tables)
        with warehouse.commit() as commit:
            build.store_tables(commit, ["stg_orders"])

    def build_and_collect_years(fact_name):
        with warehouse.commit() as commit:
            store_star(commit, [fact_name], verify=False)
        return collect_values(warehouse.table(fact_name), "purchase_year")

    join_spy = Mock(wraps=DEFINITIONS["keyed_orders"])
    with patch.dict(DEFINITIONS, keyed_orders=join_spy):
        load_and_stage_orders(2017)
        assert (
            build_and_collect_years("fact_delivery")
            == build_and_collect_years("fact_review")
            == [2017]
        )
        assert join_spy.call_count == 1
        load_and_stage_orders(2018)
        assert build_and_collect_years("fact_review") == [2018]


@pytest.mark.parametrize("crowded_rows", [0, 1000, grouping.CROWDED_ROWS])
def test_distinct_counts_are_exact_regardless_of_skew_threshold(
    spark, monkeypatch, crowded_rows
):
    def build_measures(count_distinct):
        return {
            "a": F.expr(count_distinct("a")),
            "b": F.expr(count_distinct("b")),
            "total": F.sum("id"),
        }

    monkeypatch.setattr(grouping, "CROWDED_ROWS", crowded_rows)
    df = spark.range(9000).selectExpr(
        "id",
        "if(id < 5000, NULL, id % 70) AS k",
        "nullif(id % 14, 3) AS a",
        "BINARY(STRING(id % 900)) AS b",
    )
    expected_df = df.groupBy("k").agg(
        *(F.count_distinct(name).alias(name) for name in "ab"),
        F.sum("id").alias("total"),
    )
    assert_same_rows(
        grouping.aggregate_groups(df, ["k"], build_measures, "id"), expected_df
    )


def test_skewed_group_is_partially_aggregated_before_shuffle(spark):
    row_count = 2 * grouping.CROWDED_ROWS
    df = spark.range(row_count).selectExpr(
        "id", "if(id < 10, id, NULL) AS k", "id % 3 AS a"
    )
    counts_df = grouping.aggregate_groups(
        df, ["k"], lambda count_distinct: {"a": F.expr(count_distinct("a"))}, "id"
    )
    with shuffles(spark) as shuffle_records:
        assert dict(counts_df.collect()) == {None: 3, **dict.fromkeys(range(10), 1)}
    assert sum(shuffle_records) < 1000


def test_marts_match_reference_with_skewed_groups_and_orders(
    spark, odd_sources, monkeypatch
):
    monkeypatch.setattr(grouping, "SAMPLE_STEP", 2)
    monkeypatch.setattr(grouping, "CROWDED_ROWS", 2)
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        warehouse = trials.build_scratch_warehouse(
            spark, odd_sources, *MART_FACT_TABLES
        )
        build.build(warehouse, [build.MART_LAYER])
    for mart in build.MART_LAYER.tables:
        assert_same_rows(
            warehouse.table(mart).drop("seller_sk"),
            run_reference_query(mart, odd_sources),
        )


def test_marts_built_from_stored_star_schema_shuffle_few_bytes_per_item(shop):
    with shop.commit() as commit:
        store_star(commit, MART_FACT_TABLES, verify=False)
    assert measure_shuffle_bytes_per_item(shop, build.MART_LAYER.run) < 580
    assert collect_values(shop.table("mart_sales_performance"), "order_count") == [
        ITEM_COUNT
    ]
    assert collect_values(shop.table("mart_customer_satisfaction"), "review_count") == [
        ITEM_COUNT
    ]
    assert (
        sum(collect_values(shop.table("mart_seller_scorecard"), "review_count"))
        == ITEM_COUNT
    )


@pytest.mark.parametrize("words", [1, sieve.WORDS])
def test_uniqueness_check_is_exact_regardless_of_prefilter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = spark.range(900).selectExpr("STRING(nullif(id % 700, 5)) AS order_id")
    duplicate_counts = dict(constraints.find_duplicate_keys(df, ["order_id"]).collect())
    assert duplicate_counts == {str(number): 2 for number in range(200) if number != 5}


def test_uniqueness_check_does_not_shuffle_unique_ids(spark):
    df = spark.range(ITEM_COUNT + 1).selectExpr(
        f"md5(STRING(id % {ITEM_COUNT})) AS order_id"
    )
    with shuffles(spark, "bytesWritten") as shuffle_bytes:
        duplicate_counts = dict(
            constraints.find_duplicate_keys(df, ["order_id"]).collect()
        )
    assert duplicate_counts == {make_synthetic_id("", 0): 2}
    assert sum(shuffle_bytes) < 20 * ITEM_COUNT
