"""Data quality metrics for reviewing and monitoring each layer. Failed checks are non-blocking."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse.functions.numbers import MONEY_TOTAL_TYPE, total
from stallhouse.functions.text import first_match
from stallhouse.model import rules, staging, star
from stallhouse.model.catalog import STAGING, Model
from stallhouse.operators.constraints import find_duplicate_keys, find_null_violations
from stallhouse.operators.joins import lookup_join, union_all
from stallhouse.operators.keys import key_variants
from stallhouse.sources.schemas import RAW_TABLES, Tables
from stallhouse.storage.audit import logged_run
from stallhouse.storage.warehouse import Warehouse

RESULTS_TABLE = "audit_quality_results"

# Table name -> check name -> SQL predicate that matches the failing rows.
CHECKS = {
    "stg_orders": {
        "invalid_delivery_date_count": "order_delivered_customer_date < order_purchase_timestamp",
    },
    "stg_order_items": {
        "invalid_price_count": "has_invalid_price",
        "invalid_freight_count": "has_invalid_freight",
    },
    "stg_products": {
        "unknown_product_category_count": "product_category_name_english = 'unknown'",
    },
    "fact_order_item": {
        "missing_customer_sk": "customer_sk IS NULL",
        "missing_product_sk": "product_sk IS NULL",
        "missing_seller_sk": "seller_sk IS NULL",
        "missing_order_status_sk": "order_status_sk IS NULL",
        "invalid_revenue_rows": "least(item_revenue, freight_value) < 0",
    },
    "fact_payment": {
        "missing_customer_sk": "customer_sk IS NULL",
        "missing_payment_type_sk": "payment_type_sk IS NULL",
        "invalid_payment_value_count": "(payment_value >= 0) IS NOT TRUE",
    },
    "fact_review": {"missing_customer_sk": "customer_sk IS NULL"},
    "fact_delivery": {"missing_customer_sk": "customer_sk IS NULL"},
}

_DISPOSITIONS = {
    "conflicting_key": "has_conflict",
    "invalid_price": "has_invalid_price",
    "invalid_freight": "has_invalid_freight",
    "reported": "has_seller",
    "unknown_seller": rules.OTHERWISE,
}

_RECONCILED_FACTS = {
    "payments": "fact_payment",
    "reviews": "fact_review",
    "deliveries / orders": "fact_delivery",
}


def _failure_count_exprs(table_name: str) -> list[str]:
    return [
        f"count_if({predicate}) AS {check}"
        for check, predicate in CHECKS[table_name].items()
    ]


def count_rows(tables: Tables, table_names: Iterable[str]) -> DataFrame:
    """Return the `row_count` of each named table."""
    return union_all(
        tables[name].selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name in table_names
    )


def count_failed_rows(tables: Tables, table_names: Iterable[str] = CHECKS) -> DataFrame:
    """Count `failed_rows` for every check on the named tables, in one pass per table."""
    return union_all(
        tables[name]
        .selectExpr(f"'{name}' AS table_name", *_failure_count_exprs(name))
        .unpivot("table_name", list(CHECKS[name]), "check_name", "failed_rows")
        for name in table_names
        if name in CHECKS
    )


def compute_distribution(
    df: DataFrame, group_col: str, amount_col: str | None = None
) -> DataFrame:
    """Return the `row_count` per value of `group_col`, and the sum of `amount_col` if given."""
    totals = [F.sum(amount_col).alias(f"total_{amount_col}")] if amount_col else []
    return df.groupBy(group_col).agg(F.count("*").alias("row_count"), *totals)


def _union_sections(*sections: tuple[str, DataFrame]) -> DataFrame:
    """Union DataFrames whose first columns are a subject and a count, tagged by section name."""
    return union_all(
        df.toDF("subject", "row_count", *df.columns[2:]).selectExpr(
            f"'{name}' AS section", "*"
        )
        for name, df in sections
    )


def build_staging_report(tables: Tables) -> DataFrame:
    """Report row counts, check failures and value distributions for the staging layer."""
    return _union_sections(
        ("rows", count_rows(tables, STAGING)),
        ("check", count_failed_rows(tables, STAGING).drop("table_name")),
        (
            "delivery_status",
            compute_distribution(tables["stg_orders"], "delivery_performance_status"),
        ),
        (
            "review_sentiment",
            compute_distribution(tables["stg_reviews"], "review_sentiment"),
        ),
        (
            "payment_type",
            compute_distribution(
                tables["stg_payments"], "payment_type", "payment_value"
            ),
        ),
    )


def build_core_report(tables: Tables) -> DataFrame:
    """Report row counts for the dimensions and the item fact, plus the fact's check failures."""
    fact = "fact_order_item"
    duplicate_keys = find_duplicate_keys(tables[fact], star.FACTS[fact].grain)
    return _union_sections(
        ("rows", count_rows(tables, [*star.DIMENSIONS, fact])),
        ("check", count_failed_rows(tables, [fact]).drop("table_name")),
        ("check", duplicate_keys.selectExpr("'duplicate_grain'", "count(*)")),
    )


def reconcile_facts(tables: Tables) -> DataFrame:
    """Compare staging and fact row counts for payments, reviews and orders, with fact checks."""
    staging_counts = union_all(
        tables[star.FACTS[fact].staged].selectExpr(
            f"'{name}' AS object_name", "count(*) AS staging_count"
        )
        for name, fact in _RECONCILED_FACTS.items()
    )
    warehouse_counts = union_all(
        tables[fact].selectExpr(
            f"'{name}' AS object_name",
            "count(*) AS warehouse_count",
            *_failure_count_exprs(fact),
        )
        for name, fact in _RECONCILED_FACTS.items()
    )
    return staging_counts.join(warehouse_counts, "object_name")


def reconcile_revenue(tables: Tables) -> DataFrame:
    """Compare valid item counts and revenue between the fact and the two marts that report them.

    The sales mart must match the fact. The scorecard excludes items from unknown sellers.
    """
    sales = star.sales(tables).selectExpr("price AS total_revenue")
    sources = {
        "fact_order_item": (sales, F.count("*")),
        "mart_sales_performance": (
            tables["mart_sales_performance"],
            F.sum("order_item_count"),
        ),
        "mart_seller_scorecard": (
            tables["mart_seller_scorecard"],
            F.sum("order_item_count"),
        ),
    }
    return union_all(
        df.agg(
            F.lit(name).alias("source_name"),
            F.count("*").alias("row_count"),
            item_count.alias("order_item_count"),
            total("total_revenue").alias("total_revenue"),
        )
        for name, (df, item_count) in sources.items()
    )


def build_revenue_bridge(tables: Tables) -> DataFrame:
    """Reconcile all source item rows and their prices to the marts, grouped by disposition.

    `null_key` and `conflicting_key` rows are quarantined, and `repeat` rows are dropped duplicates.
    `invalid_price` and `invalid_freight` items are in the fact but excluded from mart revenue.
    `unknown_seller` items are in the sales mart but not the scorecard; `reported` items are in both.
    """
    key_cols = rules.NATURAL_KEYS["stg_order_items"]
    items = tables["stg_order_items"].select(*RAW_TABLES["raw_order_items"])
    totals = [F.count("*").alias("row_count"), total("price").alias("total_price")]
    null_key_label = F.lit("null_key").alias("disposition")
    null_key_totals = (
        find_null_violations(items, key_cols).groupBy(null_key_label).agg(*totals)
    )

    items_by_key = key_variants(items, key_cols, *totals).select("*", "first_variant.*")
    current_sellers = tables["dim_seller"].filter("is_current")
    seller_lookup = current_sellers.selectExpr("seller_id", "true AS has_seller")
    first_row = F.struct(
        first_match(_DISPOSITIONS).alias("disposition"),
        F.expr("1L AS row_count"),
        F.col("price").cast(MONEY_TOTAL_TYPE).alias("total_price"),
    )
    duplicate_rows = F.struct(
        F.expr("if(has_conflict, 'conflicting_key', 'repeat') AS disposition"),
        F.expr("row_count - 1 AS row_count"),
        F.expr("total_price - coalesce(price, 0)")
        .cast(MONEY_TOTAL_TYPE)
        .alias("total_price"),
    )
    return (
        lookup_join(staging.clean_order_items(items_by_key), seller_lookup, "seller_id")
        .select(F.inline(F.array(first_row, duplicate_rows)))
        .filter("row_count > 0")
        .unionByName(null_key_totals)
        .groupBy("disposition")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.zeroifnull(total("total_price")).alias("total_price"),
        )
    )


def log_results(warehouse: Warehouse) -> DataFrame:
    """Run all checks, append the results to the audit table, and return this run's results."""
    with logged_run(warehouse, "quality_checks") as run, warehouse.commit() as commit:
        results = count_failed_rows(Model(commit)).select(
            "table_name",
            "check_name",
            F.expr("if(failed_rows = 0, 'PASS', 'FAIL') AS check_status"),
            "failed_rows",
        )
        return commit.append(RESULTS_TABLE, run.stamp(results, "checked_at"))
