"""Dashboard measures, defined once and evaluated for any slicers and drill-down level."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallhouse.functions.numbers import divide_as_double, total, unrounded_mean
from stallhouse.sources.schemas import Tables

# Represents totals exactly and rates to 12 decimal places.
_MEASURE_TYPE = "decimal(38,12)"


def _sales_measures() -> dict[str, Column]:
    return {
        "total_revenue": total("total_revenue"),
        "total_freight_value": total("total_freight_value"),
        "total_orders": F.sum("order_count"),
        "average_order_value": divide_as_double(
            "sum(total_revenue)", "sum(order_count)"
        ),
    }


def _delivery_measures() -> dict[str, Column]:
    orders_with_duration = "sum(nvl2(avg_delivery_days, order_count, 0))"
    return {
        "delivery_orders": F.sum("order_count"),
        "late_orders": F.sum("late_order_count"),
        "late_delivery_rate": divide_as_double(
            "sum(late_order_count)", "sum(order_count)"
        ),
        "on_time_delivery_rate": divide_as_double(
            "sum(on_time_order_count)", "sum(order_count)"
        ),
        "avg_delivery_days": divide_as_double(
            "sum(avg_delivery_days * order_count)", orders_with_duration
        ),
    }


def _satisfaction_measures() -> dict[str, Column]:
    return {
        "total_reviews": F.sum("review_count"),
        "negative_review_rate": divide_as_double(
            "sum(negative_review_count)", "sum(review_count)"
        ),
        "positive_review_rate": divide_as_double(
            "sum(positive_review_count)", "sum(review_count)"
        ),
        "avg_review_score": unrounded_mean("avg_review_score"),
        "avg_delay_days": unrounded_mean("avg_delay_days"),
    }


def _seller_measures() -> dict[str, Column]:
    return {
        "seller_count": F.count("*"),
        "seller_total_revenue": total("total_revenue"),
        "avg_seller_review_score": unrounded_mean("avg_review_score"),
        "avg_seller_late_rate": unrounded_mean("late_delivery_rate"),
    }


# Page name -> (source mart, function that builds the page's aggregate expressions).
PAGES: dict[str, tuple[str, Callable[[], dict[str, Column]]]] = {
    "sales": ("mart_sales_performance", _sales_measures),
    "delivery": ("mart_delivery_performance", _delivery_measures),
    "satisfaction": ("mart_customer_satisfaction", _satisfaction_measures),
    "sellers": ("mart_seller_scorecard", _seller_measures),
}


def apply_slicers(df: DataFrame, slicers: Mapping[str, Sequence]) -> DataFrame:
    """Filter to rows that match a selected value in every slicer column. `None` matches nulls."""
    for column, values in slicers.items():
        is_selected = F.col(column).isin(
            [value for value in values if value is not None]
        )
        df = df.filter(
            is_selected | F.isnull(column) if None in values else is_selected
        )
    return df


@dataclass(frozen=True)
class View:
    """The grouping, slicers and measures selected on one dashboard page.

    `by` lists the grouping columns. With `drill`, they form a hierarchy that is rolled up to
    subtotals and a grand total. An empty `measures` selects all of the page's measures.
    """

    page: str
    by: Sequence[str] = ()
    slicers: Mapping[str, Sequence] = field(default_factory=dict)
    measures: Sequence[str] = ()
    drill: bool = False

    def table(self, tables: Tables) -> DataFrame:
        """Return one row per group and one column per measure, plus `depth` if `drill` is set."""
        mart, build_measures = PAGES[self.page]
        page_measures = build_measures()
        measures = [
            page_measures[name].alias(name) for name in self.measures or page_measures
        ]
        df = apply_slicers(tables[mart], self.slicers)
        if not self.drill:
            return df.groupBy(*self.by).agg(*measures)
        depth = F.expr(f"{len(self.by)} - bit_count(grouping_id()) AS depth")
        return df.rollup(*self.by).agg(depth, *measures)

    def cells(self, tables: Tables) -> DataFrame:
        """Unpivot `table` to one row per group and measure, with the same schema for every view.

        `level` is the row's most granular grouping column, and `member` is a JSON array of its
        grouping values, from coarsest to finest.
        """
        aggregated_df = self.table(tables)
        depth = F.col("depth") if self.drill else F.lit(len(self.by))
        group_values = F.expr(
            f"array({', '.join(f'STRING({name})' for name in self.by)})"
        )
        measure_cols = [
            name for name in aggregated_df.columns if name not in (*self.by, "depth")
        ]
        wide_df = aggregated_df.select(
            F.lit(self.page).alias("page"),
            F.get(F.lit(["total", *self.by]), depth).alias("level"),
            F.to_json(F.slice(group_values.cast("array<string>"), 1, depth)).alias(
                "member"
            ),
            *(F.col(name).cast(_MEASURE_TYPE) for name in measure_cols),
        )
        return wide_df.unpivot(
            ["page", "level", "member"], measure_cols, "measure", "value"
        )
