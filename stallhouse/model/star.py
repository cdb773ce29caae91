"""Star schema definitions, and accessors that join each fact to the requested dimensions.

Stored facts are joined to dimensions by surrogate key. If a fact is not stored, the same columns
are derived from the accepted rows by natural key, so ad hoc queries avoid generating surrogate keys
only to resolve them again. The choice is transparent to marts and reports.

Dimension attributes are requested by role: "customer", "status", "product", "seller",
"payment_type", or "graded_seller" for the seller with its performance segment. Customers, products
and sellers include a `customer_key`, `product_key` or `seller_key`, which identifies the member and
is null if the dimension has no match. Requesting only that key from a stored fact needs no join.
"""

from collections import ChainMap
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse.functions.dates import date_from_key
from stallhouse.model import rules
from stallhouse.model.facts import with_item_totals
from stallhouse.operators.history import VERSION_COLUMNS
from stallhouse.operators.joins import lookup_join
from stallhouse.operators.packing import pack_ids
from stallhouse.sources.schemas import Tables


@dataclass(frozen=True)
class StarTable:
    """The keys of a dimension or fact table, and its source staging table, if any."""

    surrogate_key: str
    natural_key: tuple[str, ...]
    staged: str | None = None
    dimensions: tuple[str, ...] = ()
    tracked: tuple[str, ...] = ()

    @property
    def grain(self) -> tuple[str, ...]:
        """The columns that identify a row: the natural key, plus `valid_from` for SCD Type 2."""
        return (*self.natural_key, "valid_from") if self.tracked else self.natural_key


def _from_staging(
    staging_table: str, surrogate_key: str, **kwargs: tuple[str, ...]
) -> StarTable:
    return StarTable(
        surrogate_key, rules.NATURAL_KEYS[staging_table], staging_table, **kwargs
    )


DIMENSIONS = {
    "dim_date": StarTable("date_sk", ("date_sk",)),
    "dim_customer": _from_staging("stg_customers", "customer_sk"),
    "dim_product": _from_staging(
        "stg_products", "product_sk", tracked=rules.PRODUCT_SCD2_COLUMNS
    ),
    "dim_seller": _from_staging(
        "stg_sellers", "seller_sk", tracked=rules.SELLER_SCD2_COLUMNS
    ),
    "dim_order_status": StarTable("order_status_sk", ("order_status",)),
    "dim_payment_type": StarTable(
        "payment_type_sk", ("payment_type", "installment_band")
    ),
}

_ORDER_DIMENSIONS = ("dim_customer", "dim_order_status")

FACTS = {
    "fact_order_item": _from_staging(
        "stg_order_items",
        "order_item_sk",
        dimensions=(*_ORDER_DIMENSIONS, "dim_product", "dim_seller"),
    ),
    "fact_payment": _from_staging(
        "stg_payments",
        "payment_sk",
        dimensions=(*_ORDER_DIMENSIONS, "dim_payment_type"),
    ),
    "fact_review": _from_staging(
        "stg_reviews", "review_sk", dimensions=_ORDER_DIMENSIONS
    ),
    "fact_delivery": _from_staging(
        "stg_orders", "delivery_sk", dimensions=_ORDER_DIMENSIONS
    ),
}

STAR_TABLES = DIMENSIONS | FACTS

_ROLES = {
    "customer": "dim_customer",
    "status": "dim_order_status",
    "product": "dim_product",
    "seller": "dim_seller",
    "graded_seller": "dim_seller",
    "payment_type": "dim_payment_type",
}
_MEMBERS = ("customer", "product", "seller")

# Table names under which a model may provide pre-joined orders and items for the four marts.
MART_ORDERS = "orders_for_marts"
MART_ITEMS = "items_for_marts"


def with_packed_ids(tables: Tables) -> Tables:
    """Pack the ids of stored facts for marts, which join on and count ids but never output them."""
    facts = ("fact_order_item", "fact_review", "fact_delivery")
    if not all(fact in tables for fact in facts):
        return tables
    return ChainMap({fact: pack_ids(tables[fact]) for fact in facts}, tables)


def _stored(tables: Tables, fact: str, roles: Sequence[str]) -> DataFrame:
    entities = [
        entity for entity in _MEMBERS if f"dim_{entity}" in FACTS[fact].dimensions
    ]
    keys = [F.col(f"{entity}_sk").alias(f"{entity}_key") for entity in entities]
    purchase_date = date_from_key("order_purchase_date_sk").alias("purchase_date")
    df = tables[fact].select("*", purchase_date, *keys)
    for dimension in (_ROLES[role] for role in roles if not role.endswith("_key")):
        attributes = tables[dimension].drop(*VERSION_COLUMNS, "created_at")
        df = lookup_join(df, attributes, DIMENSIONS[dimension].surrogate_key)
    return df


def _with_member(
    tables: Tables, df: DataFrame, entity: str, roles: Sequence[str]
) -> DataFrame:
    """Look up the accepted customer, product or seller by natural key, if requested in `roles`."""
    key, natural_key = f"{entity}_key", f"{entity}_id"
    if entity not in roles and key not in roles:
        return df
    return lookup_join(df, tables[f"keyed_{entity}s"], natural_key)


def _derive_orders(tables: Tables, roles: Sequence[str]) -> DataFrame:
    if (joined := tables.get(MART_ORDERS)) is not None:
        return joined
    return _with_member(tables, tables["order_headers"], "customer", roles)


def orders(tables: Tables, *roles: str) -> DataFrame:
    """Return one row per order, with its `purchase_date` and delivery outcome."""
    if "fact_delivery" in tables:
        return _stored(tables, "fact_delivery", roles)
    return _derive_orders(tables, roles)


def deliveries(tables: Tables, *roles: str) -> DataFrame:
    """Return `orders` with each order's item count, sellers, item value and freight."""
    df = orders(tables, *roles)
    return (
        df
        if "fact_delivery" in tables
        else with_item_totals(df, tables["accepted_items"])
    )


def order_items(tables: Tables, *roles: str) -> DataFrame:
    """Return every item, valid or not, with its order's `purchase_date` and delivery outcome."""
    if "fact_order_item" in tables:
        return _stored(tables, "fact_order_item", roles)
    if (joined := tables.get(MART_ITEMS)) is not None:
        return joined
    df = tables["accepted_items"]
    for entity in ("product", "seller"):
        df = _with_member(tables, df, entity, roles)
    # Join orders last to avoid carrying their columns through the other joins.
    df = lookup_join(df, _derive_orders(tables, roles), "order_id")
    if "graded_seller" in roles:
        sellers = tables["dim_seller"].filter("is_current").drop(*VERSION_COLUMNS)
        df = lookup_join(df, sellers, "seller_id")
    return df


def seller_foreign_key(tables: Tables) -> str:
    """Return the foreign key from `order_items` to `dim_seller`, for joining after aggregation."""
    return "seller_sk" if "fact_order_item" in tables else "seller_id"


def sales(tables: Tables, *roles: str) -> DataFrame:
    """Return the `order_items` that count as sales: those with a valid price and freight."""
    return order_items(tables, *roles).filter(rules.VALID_ITEM)


def payments(tables: Tables, *roles: str) -> DataFrame:
    """Return one row per payment, with its order's `purchase_date`."""
    if "fact_payment" in tables:
        return _stored(tables, "fact_payment", roles)
    return lookup_join(
        tables["accepted_payments"], _derive_orders(tables, roles), "order_id"
    )


def reviews(tables: Tables) -> DataFrame:
    """Return all review rows, including duplicates, with their `review_date`."""
    if "fact_review" in tables:
        creation_date = date_from_key("review_creation_date_sk")
        return tables["fact_review"].withColumn("review_date", creation_date)
    return tables["accepted_reviews"].withColumnRenamed(
        "review_creation_date_only", "review_date"
    )
