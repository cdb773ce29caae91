"""Global ranks and running totals that avoid sorting a whole table in a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each bucket spans 0.1% of its values' magnitude, so all 38-digit decimals fit in 180,000 buckets.
_BUCKETS_PER_LOG_UNIT = 1000


def total_above(df: DataFrame, value_col: str, weight: Column) -> DataFrame:
    """For each distinct value, sum the `weight` of all rows with a greater value as `total_above`.

    Nulls sort highest. Equal values are aggregated first, so ties cannot cause skew. Running totals
    are then computed within narrow value buckets. Only the bucket totals, which are bounded in
    number, are moved to a single partition and broadcast back.
    """
    bucket = F.expr(
        f"floor(sign({value_col}) * log1p(abs({value_col})) * {_BUCKETS_PER_LOG_UNIT})"
    )
    bucketed_df = (
        df.groupBy(value_col)
        .agg(F.sum(weight).alias("_weight"))
        .withColumn("_bucket", bucket)
    )

    def sum_preceding_weights(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            F.desc_nulls_first(order_col)
        )
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.zeroifnull(F.sum("_weight").over(preceding_window))

    offsets_df = (
        bucketed_df.groupBy(F.col("_bucket").alias("_offset_bucket"))
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            "_offset_bucket", sum_preceding_weights("_offset_bucket").alias("_offset")
        )
    )
    return (
        bucketed_df.withColumn("_within", sum_preceding_weights(value_col, "_bucket"))
        .join(F.broadcast(offsets_df), F.expr("_bucket <=> _offset_bucket"))
        .selectExpr(value_col, "_offset + _within AS total_above")
    )


def top_n(df: DataFrame, n: int, measure: str, tie_breaker: str) -> DataFrame:
    """Return the top `n` rows by `measure`, nulls last, with a 1-based `position` column."""
    sort_order = [F.desc_nulls_last(measure), F.asc_nulls_last(tie_breaker)]
    position = F.row_number().over(Window.orderBy(*sort_order))
    return df.orderBy(*sort_order).limit(n).select(position.alias("position"), "*")
