"""Tests for the ML models: holdout accuracy, data leakage and edge-case input."""

import shutil
from collections import Counter
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from stallhouse.prediction.delivery import delivery_days_estimate, late_delivery_risk
from stallhouse.prediction.features import build_order_features
from stallhouse.prediction.sellers import seller_clusters
from stallhouse.prediction.sentiment import review_comment_sentiment
from tests.brute_force import area_under_curve
from tests.support import (
    collect_by_key,
    get_data_folder,
    build_model,
    collect_rows,
    run_duckdb_sql,
    run_reference_query,
    collect_values,
    write_sources,
)

CUTOFF = datetime(2018, 7, 1)
SIZES = ["sf0.01", "sf0.1"]


def get_orders_since_cutoff(folder):
    orders = collect_rows(
        run_reference_query("accepted_orders", folder),
        "order_id",
        "order_purchase_timestamp",
    )
    return [
        order_id
        for order_id, purchased_at in orders
        if purchased_at and purchased_at >= CUTOFF
    ]


@pytest.mark.parametrize("size", SIZES)
def test_late_delivery_risk_meets_auc_threshold(spark, size):
    rows = collect_rows(
        late_delivery_risk(spark, get_data_folder(size)), "late_probability", "was_late"
    )
    assert area_under_curve(*zip(*(row for row in rows if row[1] is not None))) >= 0.68


@pytest.mark.parametrize("size", SIZES)
def test_delivery_estimate_mae_beats_median_baseline(spark, size):
    columns = ("delivery_days", "order_delivered_customer_date")
    orders = collect_rows(
        run_reference_query("accepted_orders", get_data_folder(size)), *columns
    )
    train_days = [
        float(days)
        for days, delivered_at in orders
        if days and days > 0 and delivered_at < CUTOFF
    ]
    rows = collect_rows(
        delivery_days_estimate(spark, get_data_folder(size)).filter(
            "delivery_days >= 0"
        )
    )
    predicted, actual = np.array([row[1:] for row in rows], float).T
    assert (
        abs(predicted - actual).mean()
        <= 0.85 * abs(np.median(train_days) - actual).mean()
    )


@pytest.mark.parametrize("size", SIZES)
def test_sentiment_accuracy_beats_majority_class_baseline(spark, size):
    predictions_df = review_comment_sentiment(spark, get_data_folder(size))
    rows = collect_rows(predictions_df.filter("review_sentiment != 'Unknown'"))
    majority_count = max(Counter(label for _, label, _ in rows).values())
    assert sum(
        label == predicted for _, label, predicted in rows
    ) >= majority_count + 0.08 * len(rows)


@pytest.mark.parametrize("size", SIZES)
def test_seller_clusters_meet_explained_variance_threshold(spark, size):
    columns = ("total_revenue", "late_delivery_rate", "avg_review_score", "cluster_id")
    rows = np.array(
        collect_rows(seller_clusters(spark, get_data_folder(size)), *columns), float
    )
    features, cluster_ids = (
        np.column_stack([np.log1p(rows[:, 0]), rows[:, 1:3]]),
        rows[:, 3],
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    clusters = [features[cluster_ids == cluster_id] for cluster_id in set(cluster_ids)]
    within_cluster_sse = sum(
        ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
    )
    assert set(cluster_ids) <= {0, 1, 2, 3}
    assert within_cluster_sse <= 0.6 * (features**2).sum()


def test_order_outcomes_do_not_leak_into_predictions(spark, tmp_path):
    folder = get_data_folder("sf0.001")
    outcome_fields = [
        "status",
        "approved_at",
        "delivered_carrier_date",
        "delivered_customer_date",
    ]
    mask_sql = ", ".join(
        f"if(order_purchase_timestamp >= '{CUTOFF}', NULL, order_{name}) AS order_{name}"
        for name in outcome_fields
    )
    masked_folder = write_sources(tmp_path)
    for table in ("order_items", "customers", "sellers", "products", "geolocation"):
        shutil.copyfile(
            f"{folder}/raw_{table}.parquet", f"{masked_folder}/raw_{table}.parquet"
        )
    masked_orders = run_duckdb_sql(
        f"SELECT * REPLACE ({mask_sql}) FROM raw_orders", folder
    )
    pq.write_table(masked_orders, f"{masked_folder}/raw_orders.parquet")

    risks = collect_by_key(
        late_delivery_risk(spark, folder), "order_id", "late_probability"
    )
    masked_risks = collect_by_key(
        late_delivery_risk(spark, masked_folder), "order_id", "late_probability"
    )
    assert len(set(risks.values())) > 10
    assert {order_id: masked_risks[order_id] for order_id in risks} == pytest.approx(
        risks, abs=2e-6
    )


def test_scores_all_orders_since_cutoff_despite_missing_data(spark, odd_sources):
    risks = collect_by_key(
        late_delivery_risk(spark, odd_sources), "order_id", "late_probability"
    )
    days = collect_by_key(
        delivery_days_estimate(spark, odd_sources), "order_id", "predicted_days"
    )
    assert list(risks) == list(days) == get_orders_since_cutoff(odd_sources) != []
    assert all(0 <= risk <= 1 for risk in risks.values())
    assert all(0 <= estimate <= 365 for estimate in days.values())


def test_order_features_include_all_sellers_and_are_not_capped(spark):
    def build_training_order(order_id, shipped_at):
        return (order_id, None, None, "2018-01-01", None, shipped_at, "2018-03-01")

    def build_scoring_order(order_id, estimated_date="2018-09-01"):
        return (order_id, None, None, "2018-08-01", None, None, None, estimated_date)

    sellers_by_order = {
        "quick": "q",
        "slow": "s",
        "alone": "q",
        "both": "qs",
        "swapped": "sq",
    }
    tables = build_model(
        spark,
        raw_orders=[
            *(
                build_training_order("quick", "2018-01-02"),
                build_training_order("slow", "2018-02-20"),
            ),
            *(
                build_scoring_order("alone"),
                build_scoring_order("both"),
                build_scoring_order("swapped"),
            ),
            *(
                build_scoring_order("far", "2020-01-01"),
                build_scoring_order("further", "2030-01-01"),
            ),
        ],
        raw_order_items=[
            (order, i, "p", seller)
            for order in sellers_by_order
            for i, seller in enumerate(sellers_by_order[order])
        ],
    )
    features = {
        row.order_id: row
        for row in build_order_features(tables, CUTOFF.date()).collect()
    }
    assert features["both"][1:] == features["swapped"][1:]
    assert features["both"].log_slowest_handling > features["both"].log_handling
    assert features["both"].log_handling > features["alone"].log_handling
    assert features["further"].log_promised > features["far"].log_promised


def test_sentiment_is_consistent_for_identical_messages_and_skips_conflicting_ids(
    spark, tmp_path
):
    # The review comments are synthetic test data.
    labeled_comments = [("great, thanks", 5), ("awful, broken", 1), ("so so", 3)] * 5
    reviews = [
        (f"r{i}", "o", score, None, text, "2018-01-01")
        for i, (text, score) in enumerate(labeled_comments)
    ]
    reviews += [
        ("unscored", "o", None, None, "Broken!", "2018-01-01"),
        ("undated", "o", 5, None, "Broken!"),
        ("long", "o", 1, None, "so " + "zzz " * 5000 + "great, thanks", "2018-07-01"),
        ("conflict", "o", 1, None, "one", "2018-08-01"),
        ("conflict", "o", 1, None, "other", "2018-08-01"),
        ("blank", "o", 1, None, " ", "2018-08-01"),
    ]
    predictions_df = review_comment_sentiment(
        spark, write_sources(tmp_path, raw_reviews=reviews)
    )
    assert collect_by_key(predictions_df, "review_id", "predicted_sentiment") == {
        "unscored": "Negative",
        "undated": "Negative",
        "long": "Positive",
    }


def test_models_return_defaults_without_training_data(spark, tmp_path):
    folder = write_sources(
        tmp_path,
        raw_orders=[("o", None, None, "2018-08-01")],
        raw_order_items=[
            ("o", 1, "p", "a", None, 5, 1),
            ("o", 2, "p", "b", None, 5, 1),
        ],
        raw_sellers=[("a",), ("b",)],
        raw_reviews=[("r", "o", 4, None, "fine", "2018-08-09")],
    )
    assert collect_values(late_delivery_risk(spark, folder), "late_probability") == [0]
    assert collect_values(
        review_comment_sentiment(spark, folder), "predicted_sentiment"
    ) == ["Neutral"]
    assert collect_values(seller_clusters(spark, folder), "cluster_id") == [0, 0]
