"""Control totals for reconciling loaded tables against their source."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse.functions.numbers import MONEY_TOTAL_TYPE
from stallhouse.model.catalog import MARTS, STAGING
from stallhouse.model.star import STAR_TABLES
from stallhouse.operators.joins import union_all
from stallhouse.plans.star_load import get_quarantine_table_name
from stallhouse.sources.schemas import RAW_TABLES, Tables
from stallhouse.storage.warehouse import get_layer

_VALID_PRICE_SQL = "if(price >= 0 AND freight_value >= 0, price, NULL)"

# SQL expression for the revenue of valid items in each table, ordered from raw to mart.
_REVENUE_EXPRESSIONS = {
    "raw_order_items": _VALID_PRICE_SQL,
    "stg_order_items": _VALID_PRICE_SQL,
    "fact_order_item": _VALID_PRICE_SQL,
    "mart_sales_performance": "total_revenue",
    "mart_seller_scorecard": "total_revenue",
}

# The order count and amount expressions for each mart.
MART_TOTALS = {
    "mart_sales_performance": ("order_count", "total_revenue"),
    "mart_delivery_performance": ("order_count", "total_order_value"),
    "mart_customer_satisfaction": ("reviewed_order_count", "NULL"),
    "mart_seller_scorecard": ("order_count", "total_revenue"),
}


def _summarize_tables(
    tables: Tables, names: Iterable[str], get_agg_exprs: Callable[[str], Sequence[str]]
) -> DataFrame:
    """Return one row per table with its name, row count and the aggregates from `get_agg_exprs`."""
    return union_all(
        tables[name].selectExpr(
            f"'{name}' AS table_name", "count(*) AS row_count", *get_agg_exprs(name)
        )
        for name in names
    )


def _sum_money_sql(amount_expr: str) -> str:
    return f"CAST(sum({amount_expr}) AS {MONEY_TOTAL_TYPE})"


def profile_raw_columns(tables: Tables) -> DataFrame:
    """Return the row count, null count and, for strings, total length of every raw column."""

    def get_profile_exprs(table: str) -> list[str]:
        struct_exprs = []
        for name, dtype in RAW_TABLES[table].items():
            length_expr = (
                f"coalesce(sum(length({name})), 0)"
                if dtype == "string"
                else "BIGINT(NULL)"
            )
            null_count_expr = f"count(*) - count({name}) AS null_count"
            struct_exprs.append(
                f"struct('{name}' AS column_name, {null_count_expr}, {length_expr} AS text_length)"
            )
        return [f"array({', '.join(struct_exprs)}) AS profile"]

    profile_df = _summarize_tables(tables, RAW_TABLES, get_profile_exprs).selectExpr(
        "*", "inline(profile)"
    )
    return profile_df.select(
        "table_name", "column_name", "row_count", "null_count", "text_length"
    )


def summarize_staging_tables(tables: Tables) -> DataFrame:
    """Return the row count and total null count of each staging table."""

    def get_null_count_exprs(table: str) -> list[str]:
        columns = tables[table].columns
        return [
            " + ".join(f"count(*) - count({name})" for name in columns)
            + " AS null_cells"
        ]

    return _summarize_tables(tables, STAGING, get_null_count_exprs)


def summarize_star_tables(
    tables: Tables, names: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Return the row count, `agg_exprs` and quarantined row count of each named star table."""
    quarantine_tables = {
        name: tables[get_quarantine_table_name(name)]
        for name in names
        if STAR_TABLES[name].staged
    }
    quarantine_counts_df = _summarize_tables(
        quarantine_tables, quarantine_tables, lambda _: []
    )
    return (
        _summarize_tables(tables, names, lambda _: agg_exprs)
        .join(
            quarantine_counts_df.withColumnRenamed("row_count", "quarantined_rows"),
            "table_name",
            "left",
        )
        .withColumn("quarantined_rows", F.zeroifnull("quarantined_rows"))
    )


def summarize_mart_tables(tables: Tables) -> DataFrame:
    """Return the row count, order total and amount total of each mart."""

    def get_agg_exprs(mart: str) -> list[str]:
        order_count_col, amount_expr = MART_TOTALS[mart]
        return [
            f"sum({order_count_col}) AS order_total",
            f"{_sum_money_sql(amount_expr)} AS amount_total",
        ]

    return _summarize_tables(tables, MARTS, get_agg_exprs)


def summarize_all_layers(tables: Tables) -> DataFrame:
    """Return the row count of every table from raw to mart, with valid revenue where available."""

    def get_agg_exprs(table: str) -> list[str]:
        revenue_expr = _sum_money_sql(_REVENUE_EXPRESSIONS.get(table, "NULL"))
        return [f"'{get_layer(table)}' AS layer", f"{revenue_expr} AS valid_revenue"]

    summary_df = _summarize_tables(
        tables, [*RAW_TABLES, *STAGING, *STAR_TABLES, *MARTS], get_agg_exprs
    )
    return summary_df.select("layer", "table_name", "row_count", "valid_revenue")


def compare_layers(before: Tables, after: Tables) -> DataFrame:
    """Summarize all layers after a load, adding prior row counts and closed SCD2 version counts."""
    scd2_tables = [name for name, spec in STAR_TABLES.items() if spec.tracked]
    closed_counts_df = _summarize_tables(
        after, scd2_tables, lambda _: ["count_if(NOT is_current) AS closed_versions"]
    )
    prior_counts_df = summarize_all_layers(before).selectExpr(
        "table_name", "row_count AS rows_before"
    )
    return (
        summarize_all_layers(after)
        .join(prior_counts_df, "table_name", "left")
        .join(closed_counts_df.drop("row_count"), "table_name", "left")
        .select(
            "layer",
            "table_name",
            "rows_before",
            "row_count",
            "closed_versions",
            "valid_revenue",
        )
    )
