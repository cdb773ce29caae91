"""Catalog of warehouse tables, mapping each name to its derivation from upstream tables."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stallhouse.model import (
    cube,
    dimensions,
    facts,
    history,
    marts,
    rules,
    scorecard,
    staging,
    star,
)
from stallhouse.operators.keys import (
    deduplicate_rows,
    key_not_null_sql,
    split_by_key_validity,
    get_conflict_free_rows,
    with_surrogate_key,
)
from stallhouse.session import run_in_parallel, materialize, scratch_folder
from stallhouse.sources.parquet import SourceFolder
from stallhouse.sources.schemas import RAW_TABLES, Tables
from stallhouse.storage.files import TemporaryFolder
from stallhouse.storage.warehouse import Warehouse

Definition = Callable[[Tables], DataFrame]


def _define_table(transform: Callable[..., DataFrame], *inputs: str) -> Definition:
    return lambda tables: transform(*(tables[name] for name in inputs))


def _source_columns(df: DataFrame, raw_table: str) -> DataFrame:
    return df.selectExpr(*RAW_TABLES[raw_table])


def _define_staged(
    clean: Callable[..., DataFrame], *inputs: str, distinct: bool = False
) -> Definition:
    def build_table(tables: Tables) -> DataFrame:
        df = clean(*(_source_columns(tables[name], name) for name in inputs))
        return df.distinct() if distinct else df

    return build_table


def _deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate orders before adding the nine derived columns, which halves the shuffle."""
    return staging.with_delivery_outcome(staging.with_clean_status(orders).distinct())


def _define_accepted(stg_table: str) -> Definition:
    return lambda tables: get_conflict_free_rows(
        tables[stg_table], rules.NATURAL_KEYS[stg_table]
    )


def _define_accepted_recomputed(
    stg_table: str, raw_table: str, derive: Callable
) -> Definition:
    """Like `_define_accepted`, but recompute derived columns instead of shuffling them."""
    key = rules.NATURAL_KEYS[stg_table]
    return lambda tables: derive(
        get_conflict_free_rows(_source_columns(tables[stg_table], raw_table), key)
    )


def _define_keyed_by_id(entity: str) -> Definition:
    key_expr = f"{entity}_id AS {entity}_key"
    return lambda tables: tables[f"accepted_{entity}s"].selectExpr("*", key_expr)


def _build_dim_date(tables: Tables) -> DataFrame:
    # Raw orders have the same dates as staged orders and avoid the cost of deduplication.
    orders = tables["stg_orders" if "stg_orders" in tables else "raw_orders"]
    return dimensions.dim_date(orders, tables["stg_order_items"], tables["stg_reviews"])


STAGING: dict[str, Definition] = {
    "stg_customers": _define_staged(
        staging.clean_customers, "raw_customers", distinct=True
    ),
    "stg_sellers": _define_staged(staging.clean_sellers, "raw_sellers", distinct=True),
    "stg_products": _define_staged(
        staging.clean_products,
        "raw_products",
        "raw_category_translation",
        distinct=True,
    ),
    "stg_orders": _define_staged(_deduplicate_orders, "raw_orders"),
    "stg_order_items": _define_staged(staging.clean_order_items, "raw_order_items"),
    "stg_payments": _define_staged(staging.clean_payments, "raw_payments"),
    "stg_reviews": _define_staged(staging.clean_reviews, "raw_reviews"),
    "stg_geolocation": _define_staged(staging.zip_locations, "raw_geolocation"),
}

# Pre-deduplication definitions of the staging tables that remove duplicates.
_STAGING_WITH_DUPLICATES: dict[str, Definition] = {
    "stg_customers": _define_staged(staging.clean_customers, "raw_customers"),
    "stg_sellers": _define_staged(staging.clean_sellers, "raw_sellers"),
    "stg_products": _define_staged(
        staging.clean_products, "raw_products", "raw_category_translation"
    ),
    "stg_orders": _define_staged(staging.clean_orders, "raw_orders"),
}

_ACCEPTED_SOURCES = {
    "accepted_customers": "stg_customers",
    "accepted_sellers": "stg_sellers",
    "accepted_products": "stg_products",
    "accepted_payments": "stg_payments",
    "accepted_orders": "stg_orders",
    "accepted_items": "stg_order_items",
}

_KEYED_MEMBERS = {
    f"keyed_{entity}s": entity for entity in ("customer", "product", "seller")
}

# Order and item columns required by the four marts.
_ORDER_COLUMNS = (
    "order_id",
    "purchase_date",
    *facts.DELIVERY_FIELDS,
    "customer_key",
    "customer_state",
    "customer_region",
)
_ITEM_COLUMNS = (
    "product_key",
    "product_category_name_english",
    "seller_key",
    "seller_id",
    "price",
    "freight_value",
    "has_invalid_price",
    "has_invalid_freight",
)

# Intermediate tables between staging and the star schema; these are never stored. A staged row is
# accepted unless its key contains a null or it conflicts with another row with the same key.
_INTERMEDIATE: dict[str, Definition] = {
    "accepted_customers": _define_accepted("stg_customers"),
    "accepted_sellers": _define_accepted("stg_sellers"),
    "accepted_products": _define_accepted("stg_products"),
    "accepted_payments": _define_accepted("stg_payments"),
    "accepted_orders": _define_accepted_recomputed(
        "stg_orders", "raw_orders", staging.with_delivery_outcome
    ),
    "accepted_items": _define_accepted_recomputed(
        "stg_order_items", "raw_order_items", staging.clean_order_items
    ),
    "accepted_reviews": lambda tables: tables["stg_reviews"].filter(
        key_not_null_sql(rules.NATURAL_KEYS["stg_reviews"])
    ),
    **{name: _define_keyed_by_id(entity) for name, entity in _KEYED_MEMBERS.items()},
    "order_headers": _define_table(facts.order_headers, "accepted_orders"),
    "keyed_orders": _define_table(
        facts.with_order_keys, "order_headers", "dim_customer", "dim_order_status"
    ),
    "sold_items": _define_table(facts.sold_items, "accepted_items", "order_headers"),
    "keyed_items": _define_table(facts.keyed_items, "accepted_items", "keyed_orders"),
}

_STAR: dict[str, Definition] = {
    "dim_date": _build_dim_date,
    "dim_customer": _define_table(dimensions.dim_customer, "accepted_customers"),
    "dim_product": _define_table(
        dimensions.dim_product, "accepted_products", "sold_items"
    ),
    "dim_seller": _define_table(
        dimensions.dim_seller, "accepted_sellers", "sold_items"
    ),
    "dim_order_status": _define_table(dimensions.dim_order_status, "stg_orders"),
    "dim_payment_type": _define_table(dimensions.dim_payment_type, "stg_payments"),
    "fact_order_item": _define_table(
        facts.fact_order_item, "keyed_items", "dim_product", "dim_seller"
    ),
    "fact_payment": _define_table(
        facts.fact_payment, "accepted_payments", "keyed_orders", "dim_payment_type"
    ),
    "fact_review": _define_table(facts.fact_review, "accepted_reviews", "keyed_orders"),
    "fact_delivery": _define_table(
        facts.fact_delivery, "keyed_orders", "accepted_items"
    ),
    "product_history": history.product_history,
    "seller_region_history": history.seller_region_history,
    "seller_segment_history": history.seller_segment_history,
}

MARTS: dict[str, Definition] = {
    "mart_sales_performance": marts.sales_performance,
    "mart_delivery_performance": marts.delivery_performance,
    "mart_customer_satisfaction": marts.customer_satisfaction,
    "mart_seller_scorecard": scorecard.seller_scorecard,
}

DEFINITIONS = (
    STAGING | _INTERMEDIATE | _STAR | MARTS | {"mart_olap_sales_cube": cube.sales_cube}
)


class Model(Mapping[str, DataFrame]):
    """Mapping of table names to lazy DataFrames, covering stored and derived tables.

    As with a `defaultdict`, `in` and iteration cover only existing entries: the stored tables.
    """

    def __init__(self, stored: Tables):
        self._stored = stored
        self._derived: dict[str, DataFrame] = {}

    def _define(self, name: str) -> DataFrame:
        return DEFINITIONS[name](self)

    def derive(self, name: str) -> DataFrame:
        """Derive a table from its inputs, even if a stored copy exists."""
        if name not in self._derived:
            if name not in DEFINITIONS:
                raise KeyError(
                    f"Table {name} is neither stored nor derived from other tables"
                )
            self._derived[name] = self._define(name)
        return self._derived[name]

    def reuse(self, name: str, df: DataFrame) -> None:
        """Register `df` as the derived table `name` for all subsequent derivations."""
        self._derived[name] = df

    def __getitem__(self, name: str) -> DataFrame:
        return self._stored[name] if name in self._stored else self.derive(name)

    def __contains__(self, name: object) -> bool:
        return name in self._stored

    def __iter__(self) -> Iterator[str]:
        return iter(self._stored)

    def __len__(self) -> int:
        return len(self._stored)


class ValidatedModel(Model):
    """Model for repeated or full-row reads. Its tables are valid for the lifetime of `scratch`.

    Each staging table's keys are validated once, on first use, instead of grouping all its rows by
    key in every query. Customers, products and sellers get numeric surrogate keys, which are much
    cheaper to shuffle than their IDs. The model is thread-safe.
    """

    def __init__(self, stored: Tables, scratch: TemporaryFolder):
        super().__init__(stored)
        self._scratch = scratch
        self._screened: dict[str, tuple[DataFrame, DataFrame]] = {}
        self._locks = {name: threading.RLock() for name in DEFINITIONS}

    def _screen(self, stg_table: str) -> tuple[DataFrame, DataFrame]:
        with self._locks[stg_table]:
            if stg_table not in self._screened:
                use_staged = (
                    stg_table in self or stg_table not in _STAGING_WITH_DUPLICATES
                )
                df = (
                    self[stg_table]
                    if use_staged
                    else _STAGING_WITH_DUPLICATES[stg_table](self)
                )
                key = rules.NATURAL_KEYS[stg_table]
                self._screened[stg_table] = split_by_key_validity(
                    df, key, self._scratch
                )
            return self._screened[stg_table]

    def _define(self, name: str) -> DataFrame:
        if name in _ACCEPTED_SOURCES:
            return self._screen(_ACCEPTED_SOURCES[name])[0]
        if entity := _KEYED_MEMBERS.get(name):
            keyed_df = with_surrogate_key(self[f"accepted_{entity}s"], f"{entity}_key")
            return materialize(keyed_df, self._scratch)
        if name == "fact_delivery":
            return facts.fact_delivery(
                self["keyed_orders"], self["accepted_items"], screened=True
            )
        return super()._define(name)

    def derive(self, name: str) -> DataFrame:
        with self._locks.get(name, nullcontext()):
            return super().derive(name)

    def derive_whole(self, name: str) -> DataFrame:
        """Like `derive`, for jobs that read all columns, where deduplication is a costly shuffle."""
        if name not in _STAGING_WITH_DUPLICATES:
            return self.derive(name)
        return deduplicate_rows(
            _STAGING_WITH_DUPLICATES[name](self),
            rules.NATURAL_KEYS[name],
            self._scratch,
        )

    def left_out(self, stg_table: str) -> DataFrame:
        """Return the distinct rejected rows of a staging table, with the rejection reason."""
        return self._screen(stg_table)[1]

    def join_for_marts(self) -> None:
        """Materialize the order and item joins, pruned to mart columns, unless facts are stored."""
        if "fact_delivery" in self or "fact_order_item" in self:
            return
        inputs = ["accepted_orders", "accepted_items", *_KEYED_MEMBERS]
        run_in_parallel(
            self["raw_orders"].sparkSession, [partial(self.derive, n) for n in inputs]
        )
        orders = star.orders(self, "customer").select(*_ORDER_COLUMNS)
        self.reuse(star.MART_ORDERS, materialize(orders, self._scratch))
        items = star.order_items(self, *marts.SALES_ROLES).select(
            *_ORDER_COLUMNS, *_ITEM_COLUMNS
        )
        self.reuse(star.MART_ITEMS, materialize(items, self._scratch))
        self.reuse("sold_items", self[star.MART_ITEMS])


def _open_tables(spark: SparkSession, folder: str) -> Tables:
    return Warehouse(spark, folder).snapshot() or SourceFolder(spark, folder)


def open_model(spark: SparkSession, folder: str) -> Model:
    """Open a model over a warehouse folder or a folder of Parquet source tables."""
    return Model(_open_tables(spark, folder))


def open_marts(spark: SparkSession, folder: str) -> ValidatedModel:
    """Like `open_model`, but share joins across marts for queries that read several of them."""
    model = ValidatedModel(_open_tables(spark, folder), scratch_folder(spark))
    if not any(mart in model for mart in MARTS):
        model.join_for_marts()
    return model
