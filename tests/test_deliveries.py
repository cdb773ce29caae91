"""Batch ingestion jobs under replays, out-of-order arrival and interrupted writes.

All records are synthetic, and some are deliberately malformed.
"""

from datetime import date

import pytest

from stallhouse.model.catalog import Model
from stallhouse.plans import deliveries, upserts
from stallhouse.plans.sales_refresh import (
    SALES_MART,
    UNDATED_MONTH_KEY,
    refresh_sales_mart,
)
from stallhouse.plans.surrogate_keys import CUSTOMER_KEYS_TABLE, assign_customer_keys
from stallhouse.sources.schemas import RAW_TABLES
from stallhouse.storage.audit import LoadError, read_run_log
from tests.support import (
    collect_by_key,
    build_landing_records,
    create_source_df,
    load_raw,
    collect_rows,
    shuffles,
    stopped_while_writing,
    collect_values,
)

HEADERS_ONLY = dict.fromkeys(RAW_TABLES, [])


@pytest.fixture
def records(spark):
    def create_january_batch(day, **lines_by_table):
        return create_source_df(
            spark,
            "landing_records",
            build_landing_records(f"2019-01-{day:02}", **lines_by_table),
        )

    return create_january_batch


def test_batch_load_is_idempotent(warehouse, records):
    batch_df = records(8, raw_sellers=["s,1,,", "s,1,,", "s,x,,"])
    first_run, second_run = (
        deliveries.load_with_rejects(warehouse, batch_df) for _ in range(2)
    )
    assert (first_run.rows_read, first_run.rows_loaded, first_run.rows_rejected) == (
        3,
        2,
        1,
    )
    assert second_run.rows_read == 0
    assert collect_values(warehouse.table("raw_sellers"), "seller_id") == ["s", "s"]
    quarantined_df = warehouse.table(deliveries.QUARANTINE_TABLE)
    assert collect_rows(
        quarantined_df, "record_text", "source_file", "record_no", "reject_reason"
    ) == [("s,x,,", "2019-01-08/raw_sellers.csv", 4, "bad_value")]


def test_reloading_file_with_changed_content_raises_load_error(warehouse, records):
    deliveries.load_with_rejects(warehouse, records(8, raw_sellers=["s,1,,", "t,x,,"]))
    with pytest.raises(LoadError, match="raw_sellers.csv .* other content"):
        deliveries.load_with_rejects(
            warehouse, records(8, raw_sellers=["s,1,,", "t,2,,"])
        )
    assert collect_values(read_run_log(warehouse), "failure_kind") == [
        None,
        "changed_file",
    ]
    deliveries.load_with_rejects(warehouse, records(9, raw_sellers=["t,2,,"]))
    assert collect_values(warehouse.table("raw_sellers"), "seller_id") == ["s", "t"]


def test_strict_load_is_atomic_per_batch_and_retries_failed_batches(warehouse, records):
    def load_batches(*batches):
        runs = deliveries.load_strictly(
            warehouse, batches[0].union(batches[1]).union(batches[2])
        )
        return [(run.batch_date.day, run.failure_kind, run.rows_loaded) for run in runs]

    valid_df = records(2, **HEADERS_ONLY | {"raw_sellers": ["b,1,,"]})
    incomplete_df = records(3, raw_sellers=["c,x,,"])
    invalid_df = records(1, **HEADERS_ONLY | {"raw_sellers": ["a,1,,", "a,x,,"]})
    expected = [(1, "bad_record", 0), (2, None, 1), (3, "missing_file", 0)]
    assert load_batches(invalid_df, valid_df, incomplete_df) == expected
    assert collect_values(warehouse.table("raw_sellers"), "seller_id") == ["b"]

    corrected_df = records(1, **HEADERS_ONLY | {"raw_sellers": ["a,1,,"]})
    assert load_batches(corrected_df, valid_df, incomplete_df) == [
        (1, None, 1),
        (3, "missing_file", 0),
    ]
    assert collect_values(warehouse.table("raw_sellers"), "seller_id") == ["a", "b"]


def test_order_upsert_handles_interruption_replay_and_late_batch(
    warehouse, tmp_path, records
):
    def get_order_statuses():
        return collect_by_key(
            warehouse.table(upserts.CURRENT_ORDERS_TABLE), "order_id", "order_status"
        )

    extract = [
        ("kept", "c", "created"),
        ("sent", "c", "created"),
        ("torn", "c"),
        ("torn", "d"),
    ]
    load_raw(warehouse, tmp_path / "sources", raw_orders=extract)
    older_df = records(8, raw_orders=["sent,c,approved,,,,,", "torn,c, Shipped,,,,,"])
    newer_df = records(
        15, raw_orders=["sent,c,shipped,,,,,", "sent,c,,,,,,", ",c,x,,,,,", "bad"]
    )
    with stopped_while_writing(upserts.UNMERGED_RECORDS_TABLE):
        upserts.upsert_orders(warehouse, newer_df)
    assert get_order_statuses() == {"kept": "created", "sent": "created"}

    for batch_df in (newer_df, newer_df, older_df):
        upserts.upsert_orders(warehouse, batch_df)
    assert get_order_statuses() == {"kept": "created", "sent": None, "torn": "shipped"}
    quarantined_df = warehouse.table(upserts.UNMERGED_RECORDS_TABLE)
    assert collect_values(quarantined_df, "reject_reason") == ["malformed", "null_key"]


def test_upsert_replaces_conflicting_rows(warehouse, tmp_path, records):
    extract = [("o", 1, "a"), ("o", 1, "b"), ("o", 2, "c")]
    load_raw(warehouse, tmp_path / "sources", raw_payments=extract)
    upserts.upsert_raw(warehouse, records(8, raw_payments=["o,1,d,,"]))
    payments_df = Model(warehouse.snapshot())["accepted_payments"]
    assert collect_by_key(payments_df, "payment_sequential", "payment_type") == {
        1: "d",
        2: "c",
    }


def test_sales_refresh_rewrites_only_affected_month_partitions(
    warehouse, tmp_path, records
):
    def get_sales_rows():
        return collect_rows(
            warehouse.table(SALES_MART), "month", "customer_state", "seller_count"
        )

    order_months = {"a": 1, "b": 2, "c": 3, "d": 4}
    load_raw(
        warehouse,
        tmp_path / "sources",
        raw_orders=[
            (key, key, None, f"2018-0{month}-01") for key, month in order_months.items()
        ],
        raw_order_items=[(key, 1, "p", key, None, 5, 1) for key in "abcde"],
    )
    batch_df = records(
        8,
        raw_customers=["b,,,,sp"],
        raw_sellers=["c,,,"],
        raw_orders=["d,,,2018-05-01 00:00:00,,,,", "e,,,2018-06-01 00:00:00,,,,"],
    )
    assert refresh_sales_mart(warehouse, batch_df.limit(0)) == []
    initial_rows = get_sales_rows()
    partition_dirs = warehouse.snapshot().tables[SALES_MART].folders
    with stopped_while_writing(SALES_MART):
        refresh_sales_mart(warehouse, batch_df)
    assert get_sales_rows() == initial_rows

    assert refresh_sales_mart(warehouse, batch_df) == [
        UNDATED_MONTH_KEY,
        *range(201802, 201807),
    ]
    assert get_sales_rows() == [
        (1, None, 0),
        (2, "SP", 0),
        (3, None, 1),
        (5, None, 0),
        (6, None, 0),
    ]
    (unchanged_dir,) = set(partition_dirs) & set(
        warehouse.snapshot().tables[SALES_MART].folders
    )
    assert unchanged_dir.endswith("201801")
    assert refresh_sales_mart(warehouse, batch_df) == []


@pytest.mark.parametrize("order", ["o0", "never seen"])
def test_sales_refresh_shuffles_only_items_in_affected_month(
    spark, warehouse, tmp_path, records, order
):
    orders = [(f"o{n}", f"c{n}", None, f"{1950 + n}-01-01") for n in range(100)]
    items = [
        (order_id, n, "p", "s", None, 5, 1)
        for order_id, *_ in orders
        for n in range(20)
    ]
    load_raw(warehouse, tmp_path / "sources", raw_orders=orders, raw_order_items=items)
    batch_df = records(8, raw_order_items=[f"{order},99,p,s,,5,1"])
    refresh_sales_mart(warehouse, batch_df.limit(0))
    with shuffles(spark) as shuffle_row_counts:
        assert len(refresh_sales_mart(warehouse, batch_df)) == 1
    assert 0 < max(shuffle_row_counts) <= 21
    assert (
        sum(collect_values(warehouse.table(SALES_MART), "order_item_count"))
        == len(items) + 1
    )


def test_surrogate_keys_are_stable_and_increase_with_each_batch(
    warehouse, tmp_path, records
):
    def assign_and_collect_keys(landing_df):
        assign_customer_keys(warehouse, landing_df)
        key_map_df = warehouse.table(CUSTOMER_KEYS_TABLE)
        return collect_by_key(
            key_map_df, "customer_id", "customer_sk", "first_batch_date"
        )

    load_raw(
        warehouse,
        tmp_path / "sources",
        raw_customers=[("z", "one"), ("z", "other"), (None,)],
    )
    newer_df = records(15, raw_customers=["a,,,,", "m,,,,"])
    landing_df = newer_df.union(records(8, raw_customers=["m,,,,", "z,,,,"]))
    keys = assign_and_collect_keys(landing_df)
    assert sorted(keys, key=lambda customer: keys[customer][0]) == ["z", "m", "a"]
    assert [keys[customer][1] for customer in "zma"] == [
        None,
        date(2019, 1, 8),
        date(2019, 1, 15),
    ]
    assert assign_and_collect_keys(landing_df) == keys
