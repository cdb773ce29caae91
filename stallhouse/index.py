"""Registry of queries by name. A query takes a session and a folder, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from stallhouse.analytics import (
    buyers,
    delivery,
    fulfilment,
    locations,
    orders,
    payments,
    reviews,
    sellers,
)
from stallhouse.model import queries as model_queries
from stallhouse.plans import trials as load_trials
from stallhouse.prediction import delivery as delivery_models
from stallhouse.prediction import sellers as seller_models
from stallhouse.prediction import sentiment
from stallhouse.quality import queries as quality_queries
from stallhouse.quality import trials as quality_trials
from stallhouse.reporting import dashboard, olap, reports
from stallhouse.sources import queries as source_queries
from stallhouse.streaming import trials as stream_trials

Query = Callable[[SparkSession, str], DataFrame]


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_query_params = list(signature.parameters)[:2] == ["spark", "folder"]
    return has_query_params and signature.return_annotation is DataFrame


def _discover_queries(*modules: ModuleType) -> dict[str, Query]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_") and _is_query(function)
    }


# Queries that read from a warehouse, or compute the same result from Parquet source tables.
REPORTS = _discover_queries(
    model_queries,
    quality_queries,
    *(dashboard, olap, reports),
    *(buyers, delivery, fulfilment, locations, orders, payments, reviews, sellers),
    *(delivery_models, seller_models, sentiment),
)

# Dry runs of load jobs on Parquet source tables, which never touch a real warehouse.
TRIALS = _discover_queries(source_queries, load_trials, quality_trials, stream_trials)
