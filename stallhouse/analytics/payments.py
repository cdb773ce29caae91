"""Item-level payment allocation over a warehouse or Parquet source tables."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallhouse.functions.numbers import MONEY_TOTAL_TYPE
from stallhouse.model import star
from stallhouse.model.catalog import open_model
from stallhouse.operators.joins import lookup_join
from stallhouse.session import materialize

# Running sums use blocks of this many item positions, to bound window partitions for large orders.
_BLOCK_ITEMS = 1 << 14
_INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def _with_running_weight(items: DataFrame) -> DataFrame:
    """Add each item's `weight` in cents, its cumulative sum (`running`) and the order total (`whole`).

    If the order's total value is zero, every item has a weight of 1.
    """
    items = items.withColumn("block", F.floor(F.col("order_item_id") / _BLOCK_ITEMS))
    order_window = Window.partitionBy("order_id")
    preceding_window = order_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_offsets = (
        items.groupBy("order_id", "block")
        .agg(F.sum("item_total_value").alias("value"), F.count("*").alias("items"))
        .select(
            "order_id",
            "block",
            F.zeroifnull(F.sum("value").over(preceding_window)).alias("value_before"),
            F.zeroifnull(F.sum("items").over(preceding_window)).alias("items_before"),
            F.sum("value").over(order_window).alias("order_value"),
            F.sum("items").over(order_window).alias("order_items"),
        )
    )
    block_window = Window.partitionBy("order_id", "block").orderBy("order_item_id")
    running_totals = items.withColumns(
        {
            "value": F.sum("item_total_value").over(block_window),
            "items": F.row_number().over(block_window),
        }
    )
    weight_exprs = {
        "weight": ("item_total_value", "1"),
        "running": ("value_before + value", "items_before + items"),
        "whole": ("order_value", "order_items"),
    }
    return lookup_join(running_totals, block_offsets, "order_id", "block").withColumns(
        {
            name: F.expr(f"if(order_value > 0, ({value}) * 100, {count})").cast(
                _INTEGER_DECIMAL_TYPE
            )
            for name, (value, count) in weight_exprs.items()
        }
    )


def _prorate_cents(weight: str) -> Column:
    """Compute `paid_cents * weight / whole`, rounded half up once using integer arithmetic."""
    numerator = f"(2 * paid_cents * ({weight}) + whole)"
    return F.expr(f"({numerator} - {numerator} % (2 * whole)) / (2 * whole)")


def payment_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Prorate each order's payments of each type across its valid items by value, to the cent.

    Each item gets the difference between consecutive rounded cumulative amounts, so allocations
    always sum to the amount paid. Orders with no valid items keep the full amount of each payment
    type in a row with null item columns.
    """
    tables = open_model(spark, folder)
    payment_totals = (
        star.payments(tables, "payment_type")
        .filter("payment_value >= 0")
        .groupBy("order_id", "payment_type")
        .agg(
            (F.sum("payment_value") * 100)
            .cast(_INTEGER_DECIMAL_TYPE)
            .alias("paid_cents")
        )
    )
    items = star.sales(tables, "product", "seller").selectExpr(
        "order_id",
        "order_item_id",
        "nvl2(product_key, product_id, NULL) AS product_id",
        "nvl2(seller_key, seller_id, NULL) AS seller_id",
        "item_total_value",
    )
    allocated_cents = F.coalesce(
        _prorate_cents("running") - _prorate_cents("running - weight"), "paid_cents"
    )
    items = materialize(items)
    matched = lookup_join(
        _with_running_weight(items), payment_totals, "order_id", how="inner"
    )
    unmatched = payment_totals.join(
        items.select("order_id").distinct(), "order_id", "left_anti"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True).select(
        *("order_id", "payment_type", "order_item_id", "product_id", "seller_id"),
        (allocated_cents / 100).cast(MONEY_TOTAL_TYPE).alias("allocated_value"),
    )
