"""Tests that streaming jobs match batch results despite out-of-order input, failures and restarts."""

import os
import random
import time
from datetime import timedelta
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from stallhouse.plain_sql import load_statements
from stallhouse.plans.raw_load import link_raw_layer
from stallhouse.plans.star_load import store_star
from stallhouse.plans.trials import PRODUCT_VERSION_COLUMNS
from stallhouse.sources.parquet import SourceFolder
from stallhouse.storage import audit
from stallhouse.streaming import jobs
from stallhouse.streaming.trials import summarize_ingested_rows
from tests.support import (
    assert_matches_sql,
    create_source_df,
    create_source_table,
    stopped_while_writing,
    collect_values,
    write_sources,
)


def stop_after_publishing(_, run):
    if run.status == "SUCCESS":
        raise OSError("Stopped on purpose")


@pytest.fixture
def run_roughly(spark, warehouse, odd_sources, tmp_path):
    """Stream tables in two batches, injecting one failure just after a commit and one mid-write."""

    def run(job, output_table, *source_tables):
        def process_available_data():
            sources = SourceFolder(spark, str(tmp_path))
            job(warehouse, *map(sources.stream, source_tables)).awaitTermination()

        def write_input_batch(batch_index):
            for table in source_tables:
                rows = pq.read_table(Path(odd_sources, f"{table}.parquet"))
                shuffled_indices = random.Random(table).sample(
                    range(len(rows)), len(rows)
                )
                folder = tmp_path / f"{table}.parquet"
                folder.mkdir(exist_ok=True)
                pq.write_table(
                    rows.take(shuffled_indices[batch_index::2]),
                    folder / f"{batch_index}.parquet",
                )
                # Backdate the second batch to simulate a late file written long before the first.
                mtime = time.time() - batch_index * timedelta(days=400).total_seconds()
                os.utime(folder / f"{batch_index}.parquet", (mtime, mtime))

        write_input_batch(0)
        with patch.object(audit, "_log", stop_after_publishing):
            with pytest.raises(Exception, match="on purpose"):
                process_available_data()
        write_input_batch(1)
        with stopped_while_writing(output_table):
            process_available_data()
        process_available_data()
        return warehouse.table(output_table)

    return run


def test_ingest(run_roughly, warehouse, odd_sources):
    run_roughly(jobs.ingest_records, "raw_orders", "landing_records")
    result_df = summarize_ingested_rows(warehouse.snapshot())
    assert_matches_sql(
        result_df, load_statements()["stream_landing_ingest"], odd_sources
    )


def test_daily_sales(run_roughly, warehouse, odd_sources):
    link_raw_layer(warehouse, odd_sources)
    result_df = run_roughly(
        jobs.track_daily_sales, jobs.DAILY_SALES_TABLE, "raw_order_items"
    )
    assert_matches_sql(result_df, load_statements()["stream_daily_sales"], odd_sources)


def test_delivery_status(run_roughly, warehouse, odd_sources):
    link_raw_layer(warehouse, odd_sources)
    result_df = run_roughly(
        jobs.track_delivery_status, jobs.DELIVERY_STATUS_TABLE, "landing_records"
    )
    assert_matches_sql(
        result_df, load_statements()["stream_delivery_status"], odd_sources
    )


def test_item_with_conflicting_duplicates_is_retracted_exactly_once(
    spark, warehouse, tmp_path
):
    link_raw_layer(warehouse, write_sources(tmp_path / "fixed"))
    (folder := tmp_path / "raw_order_items.parquet").mkdir()

    def ingest_and_get_revenue(batch_index, **prices):
        items = [
            (order_id, 1, "p", "s", None, price, 0)
            for order_id in prices
            for price in prices[order_id]
        ]
        pq.write_table(
            create_source_table("raw_order_items", items),
            folder / f"{batch_index}.parquet",
        )
        stream = SourceFolder(spark, str(tmp_path)).stream("raw_order_items")
        jobs.track_daily_sales(warehouse, stream).awaitTermination()
        return collect_values(warehouse.table(jobs.DAILY_SALES_TABLE), "total_revenue")

    assert ingest_and_get_revenue(
        1, kept=[1, 1], twice=[20], at_once=[300], torn=[5, 6]
    ) == [321]
    assert ingest_and_get_revenue(2, kept=[1], twice=[21], at_once=[300], torn=[7]) == [
        301
    ]
    assert ingest_and_get_revenue(3, twice=[19, 22], at_once=[299, 301]) == [1]
    assert all(
        len(table.folders) == 1 for table in warehouse.snapshot().tables.values()
    )


def test_only_hot_order_keys_are_salted(spark):
    reviews = [(f"r{n}", "hot" if n % 3 == 0 else f"o{n}", 1) for n in range(240)]
    join_inputs = create_source_df(spark, "raw_orders", []), create_source_df(
        spark, "raw_reviews", reviews
    )
    assert jobs.compute_alert_splits(*join_inputs, least_rows=1) == {
        "review": {"hot": 3},
        "order": {},
    }


def test_alerts(run_roughly, odd_sources):
    max_splits = {"order": 3, "review": 4}
    splits = {
        side: {f"o{n}": n % limit + 1 for n in range(70)}
        for side, limit in max_splits.items()
    }
    job = partial(jobs.raise_alerts, splits=splits)
    result_df = run_roughly(job, jobs.ALERTS_TABLE, "raw_orders", "raw_reviews")
    assert_matches_sql(
        result_df, load_statements()["stream_late_negative_reviews"], odd_sources
    )


def test_product_history(run_roughly, warehouse, odd_sources):
    link_raw_layer(warehouse, odd_sources)
    with warehouse.commit() as commit:
        store_star(commit, ["dim_product"], verify=False)
    result_df = run_roughly(jobs.track_products, "dim_product", "product_updates")
    statement = load_statements()["stream_product_history"]
    assert_matches_sql(
        result_df.select(*PRODUCT_VERSION_COLUMNS), statement, odd_sources
    )
