"""Clustering of orders by shared reviews, over a warehouse or Parquet source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallhouse.model import star
from stallhouse.model.catalog import open_model
from stallhouse.operators.components import connected_components
from stallhouse.operators.joins import lookup_join, union_all


def cluster_orders(reviews: DataFrame) -> DataFrame:
    """Return orders in clusters of two or more, with each cluster's order and review counts.

    The cluster id is its minimum order id. Each review's orders are linked to the one with the
    lowest id rather than pairwise, so the edge count is linear in the number of orders.
    """
    order_id_ranges = reviews.groupBy("review_id").agg(
        F.min("order_id").alias("node"), F.max("order_id").alias("last_order")
    )
    edges = lookup_join(
        reviews, order_id_ranges.filter("node != last_order"), "review_id", how="inner"
    )
    members = connected_components(edges.select("node", "order_id"))
    cluster_reviews = lookup_join(order_id_ranges, members, "node", how="inner").select(
        "component", "review_id"
    )
    clusters = (
        union_all([members, cluster_reviews])
        .groupBy("component")
        .agg(
            F.min("node").alias("cluster_id"),
            F.count("node").alias("cluster_orders"),
            F.count("review_id").alias("cluster_reviews"),
        )
    )
    return lookup_join(members, clusters, "component").selectExpr(
        "node AS order_id", "cluster_id", "cluster_orders", "cluster_reviews"
    )


def review_order_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Find clusters of orders transitively linked by shared reviews, which inflate review rates."""
    return cluster_orders(star.reviews(open_model(spark, folder)))
