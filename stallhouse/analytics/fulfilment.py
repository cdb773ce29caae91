"""Order backlog and late delivery analysis over a warehouse or Parquet source tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallhouse.functions.dates import days_between
from stallhouse.functions.numbers import rounded_mean
from stallhouse.functions.text import first_match
from stallhouse.model import rules
from stallhouse.model.catalog import open_model
from stallhouse.operators.joins import lookup_join

# `deadline` is the latest `shipping_limit_date` among an order's items.
_DELAY_CAUSES = {
    "on_time": "NOT is_late_delivery",
    "seller": "order_delivered_carrier_date > deadline",
    "carrier": "order_delivered_carrier_date <= deadline",
    "unknown": rules.OTHERWISE,
}

# The start and end milestones of each fulfilment stage.
_STAGES = {
    "approval_days": ("purchase", "approval"),
    "handling_days": ("approval", "carrier"),
    "transit_days": ("carrier", "delivery"),
}


def late_delivery_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Count delivered orders by purchase month and delay cause, with average stage durations.

    The marts count late orders but do not attribute the delay. A late order is attributed to the
    seller if it reached the carrier after its latest shipping deadline, and otherwise to the
    carrier. On-time orders are included as a baseline for the stage durations.
    """
    tables = open_model(spark, folder)
    deadlines = (
        tables["accepted_items"]
        .groupBy("order_id")
        .agg(F.max("shipping_limit_date").alias("deadline"))
    )
    durations = {
        stage: days_between(rules.MILESTONES[start], rules.MILESTONES[end])
        for stage, (start, end) in _STAGES.items()
    }
    return (
        tables["accepted_orders"]
        .filter("order_delivered_customer_date IS NOT NULL")
        .join(deadlines, "order_id", "left")
        .withColumns(durations)
        .groupBy(
            F.year("order_purchase_date").alias("year"),
            F.month("order_purchase_date").alias("month"),
            first_match(_DELAY_CAUSES).alias("cause"),
        )
        .agg(
            F.count("*").alias("order_count"),
            *(
                rounded_mean(column).alias(f"avg_{column}")
                for column in (*_STAGES, "delay_days")
            ),
        )
    )


def order_backlog_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count open and overdue orders per customer region at the end of each day with activity.

    An order is open from purchase until delivery, and overdue from the day after its estimated
    delivery date. Orders that were canceled without delivery, have no purchase date or were
    delivered before purchase are excluded. Each order produces at most four events regardless of
    its age, and running totals are computed over one row per region and day.
    """
    tables = open_model(spark, folder)
    customer_orders = lookup_join(
        tables["order_headers"], tables["accepted_customers"], "customer_id"
    )
    orders = customer_orders.selectExpr(
        "customer_region",
        "purchase_date AS placed",
        "order_delivered_customer_date_only AS delivered",
        "order_estimated_delivery_date_only AS promised",
        f"(order_status IN {rules.CANCELED_STATUSES}) IS TRUE AS is_called_off",
    )
    overdue_start = "greatest(promised + 1, placed)"
    becomes_overdue = (
        f"promised IS NOT NULL AND (delivered <= {overdue_start}) IS NOT TRUE"
    )
    events = (
        orders.filter(
            "placed IS NOT NULL AND coalesce(delivered >= placed, NOT is_called_off)"
        )
        .withColumn("overdue", F.expr(f"if({becomes_overdue}, {overdue_start}, NULL)"))
        .withColumn("caught_up", F.expr("nvl2(overdue, delivered, NULL)"))
        .unpivot(
            "customer_region",
            ["placed", "delivered", "overdue", "caught_up"],
            "event",
            "day",
        )
        .filter("day IS NOT NULL")
    )
    running_window = Window.partitionBy("customer_region").orderBy("day")
    return (
        events.groupBy("customer_region", "day")
        .agg(
            F.expr("count_if(event = 'placed') AS placed_orders"),
            F.expr("count_if(event = 'delivered') AS delivered_orders"),
            F.expr(
                "count_if(event = 'overdue') - count_if(event = 'caught_up') AS newly_overdue"
            ),
        )
        .withColumns(
            {
                "open_orders": F.sum(F.expr("placed_orders - delivered_orders")).over(
                    running_window
                ),
                "overdue_orders": F.sum("newly_overdue").over(running_window),
            }
        )
        .drop("newly_overdue")
    )
