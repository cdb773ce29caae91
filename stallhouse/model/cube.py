"""Sales subtotals with exact order counts at every level.

An order has one date and one customer, so order counts are additive along those dimensions. Only
product and seller attributes, which can vary within an order, need a distinct count per level.
Items are therefore aggregated once per subset of those attributes, then rolled up by summing.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallhouse.functions.numbers import total
from stallhouse.model import facts, star
from stallhouse.sources.schemas import Tables

ORDER_ATTRIBUTES = (
    "year",
    "quarter",
    "month",
    "purchase_date",
    "customer_region",
    "customer_state",
    "customer_city",
    "order_status",
    "delivery_performance_status",
)
MEASURES = ("total_revenue", "total_freight_value", "order_item_count", "order_count")


def with_calendar(sales: DataFrame) -> DataFrame:
    """Add the purchase year, quarter and month. Filtering on the year enables partition pruning."""
    return sales.withColumns(
        {
            "year": F.col(facts.PARTITION_COLUMN),
            "quarter": F.quarter("purchase_date"),
            "month": F.month("purchase_date"),
        }
    )


def _level(dimensions: Sequence[str], subset: Sequence[str]) -> Column:
    """Return the bitmask of rolled-up dimensions in `subset`; the last of `dimensions` is bit 0."""
    bits = {name: 2**position for position, name in enumerate(reversed(dimensions))}
    return F.expr(
        " + ".join(["0", *(f"grouping({name}) * {bits[name]}" for name in subset)])
    )


def aggregate_grouping_sets(
    sales: DataFrame, dimensions: Sequence[str], grouping_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Aggregate the sales measures for each of `grouping_sets`, which are subsets of `dimensions`.

    A rolled-up dimension is null and has its bit set in `grouping_level`.
    """
    order_dims = [name for name in dimensions if name in ORDER_ATTRIBUTES]
    item_dims = [name for name in dimensions if name not in ORDER_ATTRIBUTES]

    def project_grouping_sets(dims: list[str]) -> list[list[str]]:
        subsets = (
            tuple(name for name in dims if name in grouping)
            for grouping in grouping_sets
        )
        return [list(subset) for subset in dict.fromkeys(subsets)]

    base_groups = sales.groupingSets(
        [order_dims + subset for subset in project_grouping_sets(item_dims)],
        *dimensions,
    )
    base_totals = base_groups.agg(
        _level(dimensions, item_dims).alias("item_level"),
        F.sum("price").alias("total_revenue"),
        F.sum("freight_value").alias("total_freight_value"),
        F.count("*").alias("order_item_count"),
        F.count_distinct("order_id").alias("order_count"),
    )
    rollup_sets = [
        [*subset, *item_dims, "item_level"]
        for subset in project_grouping_sets(order_dims)
    ]
    rollup_totals = base_totals.groupingSets(
        rollup_sets, *dimensions, "item_level"
    ).agg(
        _level(dimensions, order_dims).alias("order_level"),
        total("total_revenue").alias("total_revenue"),
        total("total_freight_value").alias("total_freight_value"),
        F.sum("order_item_count").alias("order_item_count"),
        F.sum("order_count").alias("order_count"),
    )
    requested_levels = [
        sum(
            2**position
            for position, name in enumerate(reversed(dimensions))
            if name not in grouping
        )
        for grouping in grouping_sets
    ]
    subtotals = rollup_totals.selectExpr(
        "item_level + order_level AS grouping_level", *dimensions, *MEASURES
    )
    return subtotals.filter(F.col("grouping_level").isin(requested_levels))


def sales_cube(tables: Tables) -> DataFrame:
    """Build the sales cube over purchase year, customer region and product category."""
    dimensions = ("year", "customer_region", "product_category_name_english")
    subsets = [subset for size in range(4) for subset in combinations(dimensions, size)]
    return aggregate_grouping_sets(
        with_calendar(star.sales(tables, "customer", "product")), dimensions, subsets
    )
