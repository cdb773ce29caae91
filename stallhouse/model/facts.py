"""The four fact tables of the star schema.

Every lookup is a left join: rows with an unmatched order, customer, product or seller are kept with
a null key. Product and seller lookups use the current version. Every fact table includes
`purchase_year`, its partition column in storage. IDs are packed while a fact table is being built.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallhouse.functions.dates import date_key
from stallhouse.model.staging import clean_order_items
from stallhouse.operators.grouping import split_skewed_groups
from stallhouse.operators.joins import lookup_join, union_all
from stallhouse.operators.keys import with_surrogate_key
from stallhouse.operators.packing import pack_ids, unpack_ids
from stallhouse.sources.schemas import RAW_TABLES

PARTITION_COLUMN = "purchase_year"
DELIVERY_FIELDS = (
    "delivery_days",
    "delay_days",
    "is_late_delivery",
    "delivery_performance_status",
)

# Source column for each date key, which is named `<role>_date_sk`.
_DATE_ROLES = {
    "order_purchase": "purchase_date",
    "order_approved": "order_approved_date",
    "order_delivered_carrier": "order_delivered_carrier_date_only",
    "order_delivered_customer": "order_delivered_customer_date_only",
    "order_estimated_delivery": "order_estimated_delivery_date_only",
    "shipping_limit": "shipping_limit_date",
    "review_creation": "review_creation_date_only",
    "review_answer": "review_answer_date_only",
}


def _date_keys(*roles: str) -> list[Column]:
    return [date_key(_DATE_ROLES[role]).alias(f"{role}_date_sk") for role in roles]


def _with_surrogate_key(
    df: DataFrame, dimension: DataFrame, surrogate_key: str, *natural_key: str
) -> DataFrame:
    """Pack the IDs and replace the natural key with the dimension's surrogate key."""
    if "is_current" in dimension.columns:
        dimension = dimension.filter("is_current")
    # Spark estimates binary values at five times the size of strings, preventing broadcast joins.
    string_casts = {name: F.col(name).cast("string") for name in natural_key}
    key_lookup = pack_ids(dimension.select(surrogate_key, *natural_key)).withColumns(
        string_casts
    )
    return lookup_join(
        pack_ids(df).withColumns(string_casts), key_lookup, *natural_key
    ).drop(*natural_key)


def order_headers(orders: DataFrame) -> DataFrame:
    """Select the columns that the fact tables need from accepted orders."""
    return orders.selectExpr(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_date AS purchase_date",
        f"year(order_purchase_date) AS {PARTITION_COLUMN}",
        "order_approved_date",
        "order_delivered_carrier_date_only",
        "order_delivered_customer_date_only",
        "order_estimated_delivery_date_only",
        *DELIVERY_FIELDS,
    )


def sold_items(items: DataFrame, headers: DataFrame) -> DataFrame:
    """Left join accepted items to their order headers."""
    return lookup_join(items, headers, "order_id")


def with_order_keys(
    rows: DataFrame, customers: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Pack the order headers' IDs and replace customer and status with surrogate keys."""
    rows = _with_surrogate_key(rows, statuses, "order_status_sk", "order_status")
    return _with_surrogate_key(rows, customers, "customer_sk", "customer_id")


def with_item_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add per-order item counts and sums, including invalid items; 0 for orders with no items."""
    totals = items.groupBy("order_id").agg(
        F.expr("INT(count(*)) AS item_count"),
        F.expr("INT(count(DISTINCT seller_id)) AS seller_count"),
        F.sum("price").alias("total_order_value"),
        F.sum("freight_value").alias("total_freight_value"),
    )
    zero_filled = {
        name: F.zeroifnull(name) for name in totals.columns if name != "order_id"
    }
    return orders.join(totals, "order_id", "left").withColumns(zero_filled)


def keyed_items(items: DataFrame, keyed_orders: DataFrame) -> DataFrame:
    """Return `sold_items` pruned for the item fact, since each dimension join shuffles the rows.

    Customer and status are surrogate keys, and columns derived from the amounts are omitted.
    """
    headers = keyed_orders.drop("order_delivered_carrier_date_only")
    items = pack_ids(items.select(*RAW_TABLES["raw_order_items"]))
    date_column = _DATE_ROLES["shipping_limit"]
    return sold_items(
        items.withColumn(date_column, F.expr(f"DATE({date_column})")), headers
    )


def fact_order_item(
    items: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Return one row per item in `keyed_items`, with its amounts and order delivery outcome."""
    # Join sellers first: the smaller table is more likely to be broadcast, so its IDs skip the shuffle.
    items = _with_surrogate_key(items, sellers, "seller_sk", "seller_id")
    items = clean_order_items(
        _with_surrogate_key(items, products, "product_sk", "product_id")
    )
    fact = items.select(
        "order_id",
        "order_item_id",
        *_date_keys("order_purchase", "order_approved", "order_delivered_customer"),
        *_date_keys("order_estimated_delivery", "shipping_limit"),
        "customer_sk",
        "product_sk",
        "seller_sk",
        "order_status_sk",
        "price",
        "freight_value",
        "item_revenue",
        "item_total_value",
        *DELIVERY_FIELDS,
        "has_invalid_price",
        "has_invalid_freight",
        PARTITION_COLUMN,
    )
    return with_surrogate_key(unpack_ids(fact), "order_item_sk")


def fact_payment(
    payments: DataFrame, keyed_orders: DataFrame, types: DataFrame
) -> DataFrame:
    """Return one row per order payment."""
    payments = _with_surrogate_key(
        payments, types, "payment_type_sk", "payment_type", "installment_band"
    )
    fact = lookup_join(payments, keyed_orders, "order_id").select(
        "order_id",
        "payment_sequential",
        *_date_keys("order_purchase"),
        "customer_sk",
        "payment_type_sk",
        "order_status_sk",
        "payment_installments",
        "payment_value",
        PARTITION_COLUMN,
    )
    return with_surrogate_key(unpack_ids(fact), "payment_sk")


def fact_review(reviews: DataFrame, keyed_orders: DataFrame) -> DataFrame:
    """Return one row per review record, keeping duplicates and omitting free-text columns."""
    fact = lookup_join(pack_ids(reviews), keyed_orders, "order_id").select(
        "review_id",
        "order_id",
        *_date_keys("review_creation", "review_answer", "order_purchase"),
        "customer_sk",
        "order_status_sk",
        "review_score",
        "review_sentiment",
        "has_review_comment",
        "review_response_days",
        PARTITION_COLUMN,
    )
    return with_surrogate_key(unpack_ids(fact), "review_sk")


def fact_delivery(
    keyed_orders: DataFrame, items: DataFrame, screened: bool = False
) -> DataFrame:
    """Return one row per order, with its milestone dates, delivery metrics and item totals.

    `screened` (already validated) items are cheap to scan, so most can be shuffled only once.
    """
    items = pack_ids(items)
    splits = [(items, keyed_orders)]
    if screened:
        splits = split_skewed_groups(
            items, ["order_id"], ["order_id", "order_item_id"], keyed_orders
        )
    fact = union_all(
        with_item_totals(orders, order_items) for order_items, orders in splits
    ).select(
        "order_id",
        *_date_keys("order_purchase", "order_approved", "order_delivered_carrier"),
        *_date_keys("order_delivered_customer", "order_estimated_delivery"),
        "customer_sk",
        "order_status_sk",
        *DELIVERY_FIELDS,
        "item_count",
        "seller_count",
        "total_order_value",
        "total_freight_value",
        PARTITION_COLUMN,
    )
    return with_surrogate_key(unpack_ids(fact), "delivery_sk")
