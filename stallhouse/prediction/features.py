"""Order features that are available at purchase time.

To prevent target leakage, outcomes enter the features only through seller handling history, which
is built from orders delivered before the cutoff. Outcomes of later orders never affect a prediction.
"""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse.analytics.delivery import with_zip_centroid
from stallhouse.functions.dates import days_between
from stallhouse.functions.geography import distance_km
from stallhouse.operators.joins import lookup_join
from stallhouse.sources.schemas import Tables

# Defaults used to impute missing seller handling time, promised delivery time and distance.
TYPICAL_HANDLING_DAYS = 2.5
TYPICAL_PROMISED_DAYS = 17
TYPICAL_DISTANCE_KM = 700

# Weight of the prior, in orders, that smooths a seller's handling time towards the typical value.
_PRIOR_ORDERS = 1

_FEATURES = {
    "log_handling": "ln(handling)",
    "log_slowest_handling": "ln(slowest_handling)",
    "squared_log_handling": "pow(ln(handling), 2)",
    "log_promised": "ln(promised)",
    "log_handling_share": "log1p(handling / promised)",
    "handling_by_promised": "ln(handling) * ln(promised)",
    "root_distance": "sqrt(distance)",
    "root_longest_distance": "sqrt(longest_distance)",
    "log_km_per_promised_day": "log1p(distance / promised)",
    "same_state_share": "coalesce(same_state_share, 0)",
    "log_items": "log1p(coalesce(items, 0))",
    "log_sellers": "log1p(coalesce(sellers, 0))",
    "log_freight": "log1p(greatest(freight, 0))",
    "no_promise": "promised_days IS NULL",
    **{f"month_{month}": f"month(purchase_date) = {month}" for month in range(2, 13)},
}


def _with_seller_handling_time(parcels: DataFrame) -> DataFrame:
    """Add `handling`: the seller's smoothed geometric mean of handling days plus one.

    Training orders use leave-one-out encoding, so like scored orders they exclude their own outcome.
    """
    parcels = parcels.withColumn(
        "own",
        F.expr("if(is_learning AND handling_days >= 0, log1p(handling_days), NULL)"),
    )
    seller_stats = (
        parcels.filter("own IS NOT NULL")
        .groupBy("seller_id")
        .agg(F.sum("own").alias("record_sum"), F.count("*").alias("record_orders"))
    )
    loo_sum = "coalesce(record_sum, 0) - coalesce(own, 0)"
    loo_count = "coalesce(record_orders, 0) - INT(own IS NOT NULL)"
    prior = f"{_PRIOR_ORDERS} * log1p({TYPICAL_HANDLING_DAYS})"
    smoothed_mean = f"exp(({loo_sum} + {prior}) / ({loo_count} + {_PRIOR_ORDERS}))"
    handling = F.expr(
        f"nvl2(record_orders, {smoothed_mean}, 1 + {TYPICAL_HANDLING_DAYS})"
    )
    return lookup_join(parcels, seller_stats, "seller_id").withColumn(
        "handling", handling
    )


def _aggregate_parcels_by_order(tables: Tables, orders: DataFrame) -> DataFrame:
    """Aggregate parcel metrics to order grain. An order has one parcel per seller."""
    parcels = (
        tables["accepted_items"]
        .groupBy("order_id", "seller_id")
        .agg(F.count("*").alias("items"), F.max("freight_value").alias("freight"))
    )
    parcels = _with_seller_handling_time(
        lookup_join(parcels, orders, "order_id", how="inner")
    )
    for party in ("seller", "customer"):
        parcels = lookup_join(parcels, tables[f"accepted_{party}s"], f"{party}_id")
        parcels = with_zip_centroid(parcels, tables["stg_geolocation"], party)
    distance = distance_km("seller_point", "customer_point")
    return parcels.groupBy("order_id").agg(
        F.sum("items").alias("items"),
        F.count("seller_id").alias("sellers"),
        F.max("freight").alias("freight"),
        F.exp(F.avg(F.ln("handling"))).alias("handling"),
        F.max("handling").alias("slowest_handling"),
        F.avg(distance).alias("distance"),
        F.max(distance).alias("longest_distance"),
        F.expr("avg(INT(customer_state = seller_state)) AS same_state_share"),
    )


def build_order_features(tables: Tables, cutoff: date) -> DataFrame:
    """Build features and labels for the training (`is_learning`) and scoring orders.

    Features cover all of an order's sellers, with maximum freight as a proxy for size. Outliers are
    log-transformed rather than clipped. Orders still open at the cutoff are excluded from both sets.
    """
    before_cutoff = f"< DATE '{cutoff.isoformat()}'"
    purchase_col = "order_purchase_timestamp"
    orders = (
        tables["accepted_orders"]
        .withColumns(
            {
                "purchase_date": F.col("order_purchase_date"),
                "is_learning": F.expr(f"order_purchase_date {before_cutoff}"),
                "handling_days": days_between(
                    purchase_col, "order_delivered_carrier_date"
                ),
                "promised_days": days_between(
                    purchase_col, "order_estimated_delivery_date"
                ),
            }
        )
        .filter(
            f"NOT is_learning OR (is_learning AND order_delivered_customer_date_only {before_cutoff})"
        )
    )
    defaults = {
        **dict.fromkeys(["handling", "slowest_handling"], 1 + TYPICAL_HANDLING_DAYS),
        **dict.fromkeys(["distance", "longest_distance"], TYPICAL_DISTANCE_KM),
    }
    orders = orders.join(
        _aggregate_parcels_by_order(tables, orders), "order_id", "left"
    ).fillna(defaults)
    promised_sql = (
        f"DOUBLE(greatest(coalesce(promised_days, {TYPICAL_PROMISED_DAYS}), 1))"
    )
    return orders.withColumn("promised", F.expr(promised_sql)).selectExpr(
        "order_id",
        "is_learning",
        "delivery_days",
        "nvl2(order_delivered_customer_date, is_late_delivery, NULL) AS was_late",
        *(f"DOUBLE({expr}) AS {name}" for name, expr in _FEATURES.items()),
    )


def with_feature_vector(orders: DataFrame) -> DataFrame:
    """Assemble the feature columns into a `features` vector for Spark ML."""
    return VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(
        orders
    )
