"""Streaming jobs. Each converges to its batch counterpart's result regardless of arrival order.

No job sets a watermark, because late rows must not be dropped. Daily sales and alerts keep their
state in Spark's keyed state store; the other jobs read it from their own tables.
"""

import json
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stallhouse.model import rules, staging
from stallhouse.model.catalog import Model
from stallhouse.operators.joins import lookup_join, semi_join, prefilter_by_keys
from stallhouse.operators.keys import key_not_null_sql
from stallhouse.plans import history, upserts
from stallhouse.plans.deliveries import store_records
from stallhouse.session import cached, run_in_parallel, materialize, scratch_folder
from stallhouse.storage.audit import JobRun
from stallhouse.storage.warehouse import Commit, Warehouse
from stallhouse.streaming.increments import add_to_totals, start_micro_batch_stream

DAILY_SALES_TABLE = "mart_daily_sales"
DELIVERY_STATUS_TABLE = "mart_daily_delivery_status"
ALERTS_TABLE = "mart_late_negative_reviews"

_ORDER_DATES_TABLE = "daily_sales_order_dates"
_CATEGORIES_TABLE = "daily_sales_categories"
_ITEM_KEY = rules.NATURAL_KEYS["stg_order_items"]

# Number of salt buckets per skewed order ID, for the "order" and "review" sides of the alert join.
Splits = dict[str, dict[str, int]]
HOT_ORDER_ROWS = 10_000
_ALERT_SPLITS = "alert_splits"


def ingest_records(
    warehouse: Warehouse, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append incoming CSV records to their raw tables or to the quarantine table."""

    def store_batch(commit: Commit, run: JobRun, batch_df: DataFrame) -> None:
        # Filters are not pushed down to a micro-batch's scan, so cache to avoid a rescan per table.
        with cached(batch_df):
            store_records(commit, run, batch_df)

    return start_micro_batch_stream(
        warehouse, "ingest_records", records, store_batch, every
    )


def _union_signed_changes(added: DataFrame, removed: DataFrame | None) -> DataFrame:
    df = added.withColumn("sign", F.lit(1))
    return (
        df if removed is None else df.unionByName(removed.withColumn("sign", F.lit(-1)))
    )


def stream_item_changes(items: DataFrame) -> DataFrame:
    """Return a change stream with `sign` 1 on an item's first arrival and -1 on its first conflict.

    Spark's state store keeps each key's distinct rows, so a micro-batch touches only its own keys.
    Each distinct row gets its micro-batch's timestamp. A key's first row is retracted when it came
    in an earlier batch and all others came in the current one, detected from the timestamp sum.
    """
    value_cols = [name for name in items.columns if name not in _ITEM_KEY]
    sign_sql = """CASE WHEN variants = 1 THEN 1
        WHEN first.stamp < now AND stamps = first.stamp + (variants - 1BD) * now THEN -1 END"""
    return (
        items.filter(key_not_null_sql(_ITEM_KEY))
        .dropDuplicates()
        .withColumn("stamp", F.unix_millis(F.current_timestamp()))
        .groupBy(*_ITEM_KEY)
        .agg(
            F.min(F.struct("stamp", *value_cols)).alias("first"),
            F.count("*").alias("variants"),
            F.sum(F.col("stamp").cast("decimal(20,0)")).alias("stamps"),
            F.max("stamp").alias("now"),
        )
        .selectExpr(
            *_ITEM_KEY, *(f"first.{name}" for name in value_cols), f"{sign_sql} AS sign"
        )
        .filter("sign IS NOT NULL")
    )


def _update_daily_sales(commit: Commit, _: JobRun, signed_items: DataFrame) -> None:
    group_cols = ["purchase_date", "product_category_name_english"]
    with scratch_folder(commit.spark) as scratch_dir:
        sales = staging.clean_order_items(signed_items).filter(rules.VALID_ITEM)
        dates, categories = commit[_ORDER_DATES_TABLE], commit[_CATEGORIES_TABLE]
        if DAILY_SALES_TABLE in commit:
            # After the initial backlog, micro-batches are small and need only a few lookup rows.
            sales = materialize(sales, scratch_dir)
            dates = prefilter_by_keys(dates, sales, "order_id")
            categories = prefilter_by_keys(categories, sales, "product_id")
        deltas = lookup_join(
            lookup_join(sales, dates, "order_id"), categories, "product_id"
        ).selectExpr(
            *group_cols,
            "BIGINT(sign) AS order_item_count",
            "if(sign > 0, price, -price) AS total_revenue",
            "if(sign > 0, freight_value, -freight_value) AS total_freight_value",
        )
        add_to_totals(commit, DAILY_SALES_TABLE, deltas, group_cols, "order_item_count")


def track_daily_sales(
    warehouse: Warehouse, items: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally aggregate sales by purchase date and category from a stream of raw items.

    Exact duplicates count once, and an item with a conflicting row is retracted. The order and
    product lookups are snapshotted when the job first starts, so an item is always retracted from
    the same group it was added to.
    """
    with warehouse.commit() as commit:
        if _ORDER_DATES_TABLE not in commit:
            tables = Model(commit)
            dates = tables["order_headers"].select("order_id", "purchase_date")
            products = tables["accepted_products"]
            categories = products.select("product_id", "product_category_name_english")
            lookups = {_ORDER_DATES_TABLE: dates, _CATEGORIES_TABLE: categories}
            run_in_parallel(
                commit.spark,
                [partial(commit.replace, *table) for table in lookups.items()],
            )
    changes = stream_item_changes(items)
    return start_micro_batch_stream(
        warehouse, "track_daily_sales", changes, _update_daily_sales, every, "update"
    )


def _update_order_counts(commit: Commit, signed_orders: DataFrame) -> None:
    status_by_column = {
        "late_order_count": "delivered_late",
        "on_time_order_count": "delivered_on_time",
        "not_delivered_order_count": "not_delivered",
    }
    deltas = signed_orders.selectExpr(
        "order_purchase_date AS purchase_date",
        "BIGINT(sign) AS order_count",
        *(
            f"if(delivery_performance_status = '{status}', sign, 0L) AS {name}"
            for name, status in status_by_column.items()
        ),
    )
    add_to_totals(
        commit, DELIVERY_STATUS_TABLE, deltas, ["purchase_date"], "order_count"
    )


def _apply_order_changes(commit: Commit, _: JobRun, records: DataFrame) -> None:
    previous = commit[upserts.CURRENT_ORDERS_TABLE]
    merged = upserts.merge_orders(commit, records)
    _update_order_counts(
        commit, _union_signed_changes(merged, semi_join(previous, merged, "order_id"))
    )


def track_delivery_status(
    warehouse: Warehouse, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert incoming order records and update order counts by purchase date and delivery status.

    This replaces the batch order merge; the two must not write to the same warehouse.
    """
    with warehouse.commit() as commit:
        if DELIVERY_STATUS_TABLE not in commit:
            upserts.start_orders(commit)
            _update_order_counts(
                commit,
                _union_signed_changes(commit[upserts.CURRENT_ORDERS_TABLE], None),
            )
    return start_micro_batch_stream(
        warehouse, "track_delivery_status", records, _apply_order_changes, every
    )


def _prepare_alert_join_inputs(
    orders: DataFrame, reviews: DataFrame
) -> dict[str, DataFrame]:
    late_orders = orders.filter(
        f"order_id IS NOT NULL AND {rules.DELIVERY_OUTCOMES['delivered_late']}"
    )
    negative_reviews = reviews.filter(rules.SENTIMENTS["Negative"])
    date_cols = ("order_delivered_customer_date", "order_estimated_delivery_date")
    return {
        "review": negative_reviews.select(
            "order_id", "review_id", "review_score"
        ).dropna(),
        "order": late_orders.select("order_id", *date_cols),
    }


def compute_alert_splits(
    orders: DataFrame, reviews: DataFrame, least_rows: int = HOT_ORDER_ROWS
) -> Splits:
    """Compute salt bucket counts from batch tables for orders that would skew the join state.

    The target bucket size is the larger of `least_rows` and the average partition size, so there
    are fewer skewed orders than partitions.
    """
    num_partitions = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compute_bucket_counts(df: DataFrame) -> dict[str, int]:
        bucket_size = max(df.count() / num_partitions, least_rows)
        counts = df.groupBy("order_id").agg(
            F.ceil(F.count("*") / bucket_size).alias("ways")
        )
        return dict(counts.filter("ways > 1").collect())

    return {
        side: compute_bucket_counts(df)
        for side, df in _prepare_alert_join_inputs(orders, reviews).items()
    }


def find_late_negative_reviews(
    orders: DataFrame, reviews: DataFrame, splits: Splits
) -> DataFrame:
    """Return each distinct pair of a late order row and a negative review of that order.

    Streams have no adaptive query execution, so orders in `splits` are salted and the other side's
    matching rows are replicated to every salt bucket. Rows of other orders are not replicated.
    """
    inputs = _prepare_alert_join_inputs(orders, reviews)

    def get_bucket_count(side: str) -> Column:
        bucket_counts = F.from_json(
            F.lit(json.dumps(splits.get(side, {}))), "map<string, bigint>"
        )
        return F.coalesce(bucket_counts[F.col("order_id")], F.lit(1))

    def add_salts(side: str, other_side: str) -> DataFrame:
        return (
            inputs[side]
            .dropDuplicates()
            .select(
                "*",
                F.pmod(F.xxhash64(*inputs[side].columns), get_bucket_count(side)).alias(
                    f"{side}_salt"
                ),
                F.explode(F.sequence(F.lit(0), get_bucket_count(other_side) - 1)).alias(
                    f"{other_side}_salt"
                ),
            )
        )

    salt_cols = ["order_salt", "review_salt"]
    pairs = add_salts("review", "order").join(
        add_salts("order", "review"), ["order_id", *salt_cols]
    )
    return pairs.drop(*salt_cols)


def raise_alerts(
    warehouse: Warehouse,
    orders: DataFrame,
    reviews: DataFrame,
    every: str | None = None,
    splits: Splits | None = None,
) -> StreamingQuery:
    """Append an alert as soon as an order has both a late delivery and a negative review.

    Skewed orders are salted per `splits`, which defaults to `compute_alert_splits` on the raw layer.
    Salting affects the state layout but not the results, so it is fixed at the first start. Join
    state is retained indefinitely on both sides; use the RocksDB store, as `build_session` does.
    """

    def append_alerts(commit: Commit, _: JobRun, alerts: DataFrame) -> None:
        commit.append(ALERTS_TABLE, alerts)

    with warehouse.commit() as commit:
        if _ALERT_SPLITS not in commit.markers:
            if splits is None and "raw_orders" in commit:
                splits = compute_alert_splits(
                    commit["raw_orders"], commit["raw_reviews"]
                )
            commit.markers[_ALERT_SPLITS] = splits or {}
    alerts = find_late_negative_reviews(orders, reviews, commit.markers[_ALERT_SPLITS])
    return start_micro_batch_stream(
        warehouse, "raise_alerts", alerts, append_alerts, every
    )


def _track_history(
    warehouse: Warehouse,
    feed: history.ChangeFeed,
    updates: DataFrame,
    every: str | None,
) -> StreamingQuery:
    def merge_batch(commit: Commit, _: JobRun, batch_df: DataFrame) -> None:
        history.merge_updates(commit, feed, batch_df)

    return start_micro_batch_stream(
        warehouse, f"track_{feed.name}", updates, merge_batch, every
    )


def track_products(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge product updates, including late and duplicate ones, into the product dimension."""
    return _track_history(warehouse, history.PRODUCT_FEED, updates, every)


def track_sellers(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge location updates, including late and duplicate ones, into the seller dimension."""
    return _track_history(warehouse, history.SELLER_FEED, updates, every)
