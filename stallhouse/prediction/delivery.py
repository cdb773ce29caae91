"""Predict late-delivery risk and delivery duration at purchase time.

Both models train on orders delivered before a cutoff and score orders purchased on or after it.
They are generalized linear models, so training sends only fixed-size aggregates over the network.
"""

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallhouse.model.catalog import open_model
from stallhouse.prediction.features import build_order_features, with_feature_vector
from stallhouse.session import cached, materialize

CUTOFF = date(2018, 7, 1)

# The L2 penalty has the weight of this many orders, so it only matters for small training sets.
_REGULARIZATION_ORDERS = 2


def _predict(orders_df: DataFrame, label_expr: str, family: str) -> DataFrame:
    """Fit a GLM on training rows with a non-null `label_expr`; add `prediction` to the scoring rows.

    If the label is constant, predict that value. If there is no training data, predict 0.
    """
    orders_df = with_feature_vector(materialize(orders_df))
    scoring_df = orders_df.filter("NOT is_learning")
    train_df = orders_df.filter("is_learning").selectExpr(
        "features", f"DOUBLE({label_expr}) AS label"
    )
    train_df = train_df.filter("label IS NOT NULL")
    with cached(train_df):
        train_count, min_label, max_label = train_df.agg(
            F.count("*"), F.min("label"), F.max("label")
        ).first()
        if min_label == max_label:
            return scoring_df.withColumn("prediction", F.lit(min_label or 0.0))
        regression = GeneralizedLinearRegression(
            family=family, regParam=_REGULARIZATION_ORDERS / train_count, tol=1e-3
        )
        return regression.fit(train_df).transform(scoring_df)


def late_delivery_risk(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each post-cutoff order's late-delivery probability and its actual outcome, if known."""
    predictions_df = _predict(
        build_order_features(open_model(spark, folder), cutoff), "was_late", "binomial"
    )
    return predictions_df.selectExpr(
        "order_id", "round(prediction, 6) AS late_probability", "was_late"
    )


def delivery_days_estimate(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each post-cutoff order's predicted delivery days and the actual value, if known.

    The label is log-transformed to target the median and resist outliers such as lost parcels.
    """
    orders_df = build_order_features(open_model(spark, folder), cutoff)
    predictions_df = _predict(
        orders_df, "if(delivery_days >= 0, log1p(delivery_days), NULL)", "gaussian"
    )
    days_expr = "round(greatest(expm1(prediction), 0), 4)"
    return predictions_df.selectExpr(
        "order_id", f"{days_expr} AS predicted_days", "delivery_days"
    )
