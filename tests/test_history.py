"""Slowly changing dimension (SCD) history across multiple merges and out-of-order updates."""

from datetime import date

import pytest

from stallhouse.model.catalog import Model
from stallhouse.model.history import get_items_as_of_purchase
from stallhouse.plans import history
from stallhouse.plans.sales_refresh import SALES_MART, refresh_sales_mart
from stallhouse.plans.star_load import set_load_date, store_star
from stallhouse.quality.queries import dq_orphan_keys
from tests.support import (
    collect_by_key,
    create_source_df,
    load_raw,
    collect_rows,
    collect_values,
)


def store(warehouse, *tables):
    with warehouse.commit() as commit:
        store_star(commit, tables, verify=False)


@pytest.fixture
def shop(warehouse, tmp_path):
    """Return a warehouse with one product, one seller, and sales on 10 and 25 January."""
    load_raw(
        warehouse,
        tmp_path / "sources",
        raw_products=[("p", "toys")],
        raw_sellers=[("s", 1, "a", "SP")],
        raw_orders=[
            ("first", "c", None, "2018-01-10"),
            ("second", "c", None, "2018-01-25"),
        ],
        raw_order_items=[
            (order_id, 1, "p", "s", None, 5, 1) for order_id in ("first", "second")
        ],
    )
    store(warehouse, "dim_product")
    return warehouse


def create_product_updates_df(spark, *updates):
    """Build updates for product "p" from (update id, day of January, category, ...) tuples."""
    rows = [
        (update_id, f"2018-01-{day:02}", "p", *values)
        for update_id, day, *values in updates
    ]
    return create_source_df(spark, "product_updates", rows)


def versions(warehouse):
    """Map each product version's (valid_from day of month, category) to its surrogate key."""
    columns = ("valid_from", "product_category_name_english", "product_sk")
    rows = collect_rows(warehouse.table("dim_product"), *columns)
    return {
        (valid_from.day, category): product_sk
        for valid_from, category, product_sk in rows
    }


def test_late_updates_split_merge_and_restore_versions_with_stable_keys(spark, shop):
    def merge_and_get_versions(*updates):
        history.update_history(
            shop, history.PRODUCT_FEED, create_product_updates_df(spark, *updates)
        )
        return versions(shop)

    initial_versions = merge_and_get_versions(
        (1, 15, "toys"), (2, 20, "books"), (3, 5, "too early")
    )
    assert list(initial_versions) == [(10, "toys"), (20, "books")]

    updated_versions = merge_and_get_versions(
        (4, 12, "games"), (5, 18, "books"), (3, 5, "too early")
    )
    assert list(updated_versions) == [
        (10, "toys"),
        (12, "games"),
        (15, "toys"),
        (18, "books"),
    ]
    assert set(initial_versions.values()) & set(updated_versions.values()) == {
        initial_versions[10, "toys"]
    }
    quarantined_df = shop.table("quarantine_product_updates")
    assert collect_rows(quarantined_df, "update_id", "quarantine_reason") == [
        (3, "too_early")
    ]

    store(shop, "dim_product")
    assert versions(shop) == updated_versions


def test_snapshot_creates_version_only_when_hash_changes(spark, shop):
    def merge_and_get_versions(day, *products):
        snapshot_df = create_source_df(spark, "raw_products", products)
        history.merge_snapshot(
            shop, history.PRODUCT_FEED, snapshot_df, date(2018, 1, day)
        )
        return list(versions(shop))

    assert merge_and_get_versions(
        12, ("p", "toys", 9), ("torn", "a"), ("torn", "b")
    ) == [(10, "toys")]
    assert merge_and_get_versions(14, ("p", "books")) == [(10, "toys"), (14, "books")]
    assert merge_and_get_versions(14, ("p", "games"), ("q", "new")) == [
        (10, "toys"),
        (14, "games"),
        (14, "new"),
    ]
    assert (
        collect_values(shop.table("quarantine_dim_product_snapshots"), "product_id")
        == ["torn"] * 2
    )


def test_late_snapshot_version_expires_at_newer_unchanged_snapshot(spark, shop):
    for day, category in [(28, "toys"), (14, "books")]:
        snapshot_df = create_source_df(spark, "raw_products", [("p", category)])
        history.merge_snapshot(
            shop, history.PRODUCT_FEED, snapshot_df, date(2018, 1, day)
        )
    assert list(versions(shop)) == [(10, "toys"), (14, "books"), (28, "toys")]


def reload_dimension(warehouse, folder, day, dimension, **tables):
    """Replace the raw layer and rebuild one dimension as of the given day of January."""
    load_raw(warehouse, folder / f"load of {day}", **tables)
    with warehouse.commit() as commit:
        set_load_date(commit, date(2018, 1, day))
        store_star(commit, [dimension])


def test_rebuild_creates_version_only_when_hash_changes(shop, tmp_path):
    initial_versions = versions(shop)
    reload_dimension(
        shop, tmp_path, 20, "dim_product", raw_products=[("p", "books", 1)]
    )
    updated_versions = versions(shop)
    assert (
        list(updated_versions) == [(10, "toys"), (20, "books")]
        and initial_versions.items() <= updated_versions.items()
    )

    reload_dimension(
        shop, tmp_path, 21, "dim_product", raw_products=[("p", "books", 2)]
    )
    reload_dimension(
        shop, tmp_path, 22, "dim_product", raw_products=[("p", "torn"), ("p", "apart")]
    )
    assert versions(shop) == updated_versions
    assert collect_values(shop.table("dim_product"), "product_name_length") == [None, 2]
    assert shop.table("quarantine_dim_product").count() == 2


def test_first_sale_preserves_versions_and_surrogate_keys(spark, warehouse, tmp_path):
    product_tables = {"raw_products": [("p", "toys")]}
    reload_dimension(warehouse, tmp_path, 2, "dim_product", **product_tables)
    history.update_history(
        warehouse,
        history.PRODUCT_FEED,
        create_product_updates_df(spark, (1, 5, "books")),
    )
    initial_versions = versions(warehouse)
    sales_tables = {
        "raw_orders": [("o", "c", None, "2018-01-20")],
        "raw_order_items": [("o", 1, "p")],
    }
    reload_dimension(
        warehouse, tmp_path, 25, "dim_product", **product_tables, **sales_tables
    )
    assert versions(warehouse) == initial_versions and list(initial_versions) == [
        (1, "toys"),
        (5, "books"),
    ]


def test_seller_region_and_segment_changes_carry_forward(spark, shop, tmp_path):
    def relocate_seller(day, state):
        updates_df = create_source_df(
            spark, "seller_updates", [(day, f"2018-01-{day}", "s", 2, "b", state)]
        )
        history.update_history(shop, history.SELLER_FEED, updates_df)

    store(shop, "dim_seller")
    relocate_seller(15, "BA")
    sales = [("o", 1, "p", "s", None, 60_000, 1)]
    reload_dimension(
        shop,
        tmp_path,
        20,
        "dim_seller",
        raw_sellers=[("s", 1, "a", "SP")],
        raw_order_items=sales,
    )
    relocate_seller(25, "PR")
    columns = ("day(valid_from)", "seller_region", "seller_performance_segment")
    assert collect_rows(shop.table("dim_seller").selectExpr(*columns)) == [
        (10, "Southeast", "Low Volume Seller"),
        (15, "Northeast", "Low Volume Seller"),
        (20, "Northeast", "Top Seller"),
        (25, "South", "Top Seller"),
    ]


def test_correction_updates_all_versions_without_creating_new_ones(spark, shop):
    history.update_history(
        shop,
        history.PRODUCT_FEED,
        create_product_updates_df(spark, (1, 20, "books", 7)),
    )
    initial_versions = versions(shop)
    correction_df = create_product_updates_df(spark, (2, 21, "games", 8))
    assert history.correct_products(shop, correction_df).count() == 2
    assert collect_values(shop.table("dim_product"), "product_name_length") == [8, 8]
    assert versions(shop) == initial_versions
    assert history.correct_products(shop, correction_df).isEmpty()


def test_correction_is_not_overwritten_by_older_correction_merge_or_rebuild(
    spark, shop
):
    def get_attributes():
        return collect_rows(
            shop.table("dim_product"), "product_name_length", "product_photos_qty"
        )

    history.correct_products(
        shop, create_product_updates_df(spark, (1, 28, "toys", None, 1, 5))
    )
    assert history.correct_products(
        shop, create_product_updates_df(spark, (2, 12, "toys", 2, 2, 2))
    ).isEmpty()
    history.update_history(
        shop,
        history.PRODUCT_FEED,
        create_product_updates_df(spark, (3, 20, "books", 3, 3, 3)),
    )
    assert get_attributes() == [(None, 5)] * 2
    store(shop, "dim_product")
    assert get_attributes() == [(None, 5)] * 2


def test_seller_relocation_preserves_revenue_and_historical_regions(spark, shop):
    store(shop, "fact_order_item")
    updates = [
        (1, "2018-01-15", "s", 2, "b", "rj"),
        (2, "2018-01-25", "s", 3, "c", "BA"),
    ]
    history.update_history(
        shop, history.SELLER_FEED, create_source_df(spark, "seller_updates", updates)
    )
    model = Model(shop.snapshot())
    scorecard_df = model["mart_seller_scorecard"].select(
        "seller_region", "total_revenue"
    )
    assert model["dim_seller"].count() == 2
    assert collect_rows(scorecard_df) == [("Northeast", 10)]
    regions = collect_by_key(
        get_items_as_of_purchase(model), "order_id", "seller_region"
    )
    assert regions == {"first": "Southeast", "second": "Northeast"}


def test_sales_refresh_and_quality_checks_include_feed_updates(
    spark, warehouse, tmp_path
):
    items = [("o", 1, "p", None, None, 5, 1)]
    load_raw(
        warehouse, tmp_path / "sources", raw_orders=[("o",)], raw_order_items=items
    )
    store(warehouse, "dim_product")
    assert collect_values(dq_orphan_keys(spark, warehouse.root), "missing_id") == ["p"]

    history.update_history(
        warehouse,
        history.PRODUCT_FEED,
        create_product_updates_df(spark, (1, 20, "books")),
    )
    refresh_sales_mart(warehouse, create_source_df(spark, "landing_records", []))
    assert collect_values(
        warehouse.table(SALES_MART), "product_category_name_english"
    ) == ["books"]
    assert dq_orphan_keys(spark, warehouse.root).isEmpty()
