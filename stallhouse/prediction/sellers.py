"""Cluster sellers by their metrics to cross-check the scorecard's fixed thresholds."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallhouse.model.catalog import open_model
from stallhouse.session import materialize

_METRIC_COLUMNS = ("total_revenue", "late_delivery_rate", "avg_review_score")
_FEATURE_EXPRESSIONS = (
    "log1p(total_revenue)",
    "DOUBLE(late_delivery_rate)",
    "DOUBLE(avg_review_score)",
)


def cluster_sellers(scorecard: DataFrame, clusters: int) -> DataFrame:
    """Run k-means on standardized log revenue, late rate and score, for sellers with all three."""
    metrics = scorecard.select(
        "seller_id", *_METRIC_COLUMNS, "seller_scorecard_segment"
    )
    sellers = materialize(metrics.dropna())
    feature_stats = sellers.selectExpr(
        *(
            f"struct(min({expr}) < max({expr}), avg({expr}), stddev_pop({expr}))"
            for expr in _FEATURE_EXPRESSIONS
        )
    ).first()
    scaled_features = [
        (F.expr(expr) - mean) / stddev
        for expr, (has_variance, mean, stddev) in zip(
            _FEATURE_EXPRESSIONS, feature_stats
        )
        if has_variance
    ]
    if not scaled_features:
        return sellers.withColumn("cluster_id", F.lit(0))
    features_df = sellers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=clusters, seed=1, tol=0.02, predictionCol="cluster_id").fit(
        features_df
    )
    return model.transform(features_df).drop("features")


def seller_clusters(spark: SparkSession, folder: str, clusters: int = 4) -> DataFrame:
    """Return each seller's cluster, scorecard segment and underlying metrics."""
    return cluster_sellers(open_model(spark, folder)["mart_seller_scorecard"], clusters)
