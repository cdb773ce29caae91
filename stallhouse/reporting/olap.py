"""OLAP slice, dice, drill-down and pivot queries on sales.

Order counts here are exact, unlike those obtained by summing mart rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallhouse.functions.numbers import total
from stallhouse.model import cube, rules, star
from stallhouse.model.catalog import open_model
from stallhouse.reporting.measures import apply_slicers

# Each hierarchy maps level names to columns, ordered from coarsest to finest.
GEOGRAPHY_HIERARCHY = {"region": "customer_region", "state": "customer_state"}
CALENDAR_HIERARCHY = {"year": "year", "quarter": "quarter", "month": "month"}


def drill_down(
    sales: DataFrame,
    hierarchy: Mapping[str, str],
    slicers: Mapping[str, Sequence] | None = None,
) -> DataFrame:
    """Apply `slicers` and return the sales grand total and subtotals for each hierarchy `level`."""
    columns = list(hierarchy.values())
    grouping_sets = [columns[:depth] for depth in range(len(columns) + 1)]
    totals_df = cube.aggregate_grouping_sets(
        apply_slicers(cube.with_calendar(sales), slicers or {}), columns, grouping_sets
    )
    level = F.get(F.lit([*reversed(hierarchy), "total"]), F.bit_count("grouping_level"))
    return totals_df.select(level.alias("level"), *columns, *cube.MEASURES)


def olap_geography_drilldown(
    spark: SparkSession, folder: str, year: int = 2018
) -> DataFrame:
    """Return one year's sales total with subtotals by customer region and state."""
    sales = star.sales(open_model(spark, folder), "customer")
    return drill_down(sales, GEOGRAPHY_HIERARCHY, {"year": [year]})


def olap_calendar_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales total with subtotals by purchase year, quarter and month."""
    return drill_down(star.sales(open_model(spark, folder)), CALENDAR_HIERARCHY)


def olap_category_region_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot revenue with product categories as rows and customer regions as columns."""
    region_by_column = {
        region.lower().replace("-", "_"): region for region in rules.REGION_STATES
    }
    region_by_column |= {"unknown_region": rules.UNKNOWN_REGION, "no_customer": None}
    revenue = F.col("total_revenue")
    pivot_columns = [
        total(F.when(F.col("customer_region").eqNullSafe(region), revenue)).alias(name)
        for name, region in region_by_column.items()
    ]
    return (
        open_model(spark, folder)["mart_sales_performance"]
        .groupBy("product_category_name_english")
        .agg(*pivot_columns, total("total_revenue").alias("total_revenue"))
    )
