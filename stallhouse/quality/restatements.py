"""Detect published metrics changed by a load, for consumers who have already reported them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallhouse.functions.numbers import MONEY_TOTAL_TYPE
from stallhouse.operators.joins import union_all
from stallhouse.plans.summaries import MART_TOTALS
from stallhouse.sources.schemas import Tables

# The key columns shared by the monthly marts, followed by each mart's own grouping key column.
_SHARED_KEY = {
    "year": "int",
    "month": "int",
    "customer_state": "string",
    "customer_region": "string",
}
_GROUP_COLUMNS = {
    "mart_sales_performance": "product_category_name_english",
    "mart_delivery_performance": "delivery_performance_status",
    "mart_customer_satisfaction": "review_sentiment",
    "mart_seller_scorecard": "seller_id",
}


def _diff_mart(mart: str, before: DataFrame, after: DataFrame) -> DataFrame:
    key_cols = [
        name for name in (*_SHARED_KEY, _GROUP_COLUMNS[mart]) if name in after.columns
    ]
    compare_cols = sorted(set(after.columns) - {*key_cols, "seller_sk"})
    # Wrap the join key in a struct to make the join null-safe.
    old_df, new_df = (
        df.select(F.struct(*key_cols).alias("key"), F.struct(*compare_cols).alias(side))
        for side, df in (("before", before), ("after", after))
    )

    def get_field(struct_col: str, name: str, dtype: str) -> Column:
        return (F.col(struct_col)[name] if name in after.columns else F.lit(None)).cast(
            dtype
        )

    changed_cols = [
        F.when(F.expr(f"NOT before.{name} <=> after.{name}"), name)
        for name in compare_cols
    ]
    added_or_removed = F.when(F.isnull("before"), "added").when(
        F.isnull("after"), "removed"
    )
    orders_col, amount_col = MART_TOTALS[mart]
    totals = [
        get_field(side, name, dtype).alias(f"{label}_{side}")
        for label, name, dtype in (
            ("orders", orders_col, "bigint"),
            ("amount", amount_col, MONEY_TOTAL_TYPE),
        )
        for side in ("before", "after")
    ]
    return (
        old_df.join(new_df, "key", "full")
        .filter("NOT before <=> after")
        .select(
            F.lit(mart).alias("table_name"),
            *(
                get_field("key", name, dtype).alias(name)
                for name, dtype in _SHARED_KEY.items()
            ),
            F.col("key")[_GROUP_COLUMNS[mart]].alias("group_value"),
            added_or_removed.otherwise("changed").alias("change_kind"),
            F.when(added_or_removed.isNull(), F.concat_ws(",", *changed_cols)).alias(
                "changed_columns"
            ),
            *totals,
        )
    )


def find_restatements(before: Tables, after: Tables) -> DataFrame:
    """Diff two snapshots of the four marts, returning each `added`, `removed` or `changed` row.

    Changed rows list the columns that differ. Order counts and amounts are shown for both snapshots.
    """
    return union_all(
        _diff_mart(mart, before[mart], after[mart]) for mart in _GROUP_COLUMNS
    )
