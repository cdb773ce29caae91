"""Build the warehouse layer by layer. Each step commits atomically before the next one reads it."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from stallhouse.model.catalog import MARTS, STAGING, ValidatedModel
from stallhouse.model.star import DIMENSIONS, FACTS
from stallhouse.plans.raw_load import replace_raw_layer
from stallhouse.plans.star_load import set_load_date, store_star
from stallhouse.session import run_in_parallel, scratch_folder
from stallhouse.sources.extracts import MANIFEST
from stallhouse.storage.audit import JobRun, logged_run
from stallhouse.storage.warehouse import Commit, Snapshot, Warehouse


def store_tables(commit: Commit, names: Sequence[str]) -> None:
    """Build and write tables in parallel. They must be independent and need no surrogate keys."""
    with scratch_folder(commit.spark) as scratch:
        model = ValidatedModel(commit, scratch)
        if set(names) == MARTS.keys():
            model.join_for_marts()

        def store_table(name: str) -> None:
            commit.replace(name, model.derive_whole(name))

        run_in_parallel(commit.spark, [partial(store_table, name) for name in names])


_SALES_INPUTS = ("stg_orders", "stg_order_items")

# Direct dependencies of each built table; `get_upstream_tables` resolves the transitive ones.
_DEPENDENCIES = {
    **{name: (name.replace("stg_", "raw_"),) for name in STAGING},
    "stg_products": ("raw_products", "raw_category_translation"),
    "dim_date": (*_SALES_INPUTS, "stg_reviews"),
    "dim_customer": ("stg_customers",),
    "dim_product": (*_SALES_INPUTS, "stg_products"),
    "dim_seller": (*_SALES_INPUTS, "stg_sellers"),
    "dim_order_status": ("stg_orders",),
    "dim_payment_type": ("stg_payments",),
    **{name: (fact.staged, *fact.dimensions) for name, fact in FACTS.items()},
    "fact_delivery": (*_SALES_INPUTS, *FACTS["fact_delivery"].dimensions),
    "mart_sales_performance": ("fact_order_item",),
    "mart_delivery_performance": ("fact_delivery",),
    "mart_customer_satisfaction": ("fact_delivery", "fact_review"),
    "mart_seller_scorecard": ("fact_order_item", "fact_review"),
    "mart_olap_sales_cube": ("fact_order_item",),
}


def get_upstream_tables(name: str) -> list[str]:
    """Return all direct and transitive dependencies of a table."""
    direct_deps = _DEPENDENCIES.get(name, ())
    return sorted(
        {
            *direct_deps,
            *(
                upstream
                for table in direct_deps
                for upstream in get_upstream_tables(table)
            ),
        }
    )


@dataclass(frozen=True)
class Step:
    """A build step whose tables are committed together."""

    name: str
    tables: tuple[str, ...]
    store: Callable[[Commit, Sequence[str]], None]

    def run(self, commit: Commit, only: Collection[str] | None = None) -> None:
        """Write the step's tables, or the subset in `only`, and record their upstream versions."""
        names = [name for name in self.tables if only is None or name in only]
        self.store(commit, names)
        commit.markers.update(
            {f"built:{n}": commit.versions(get_upstream_tables(n)) for n in names}
        )

    def outdated(self, snapshot: Snapshot) -> list[str]:
        """Return the step's tables that have not been built since an upstream table last changed."""
        recorded_versions = {
            name: snapshot.markers.get(f"built:{name}") for name in self.tables
        }
        return [
            name
            for name in self.tables
            if recorded_versions[name] != snapshot.versions(get_upstream_tables(name))
        ]


STAGING_LAYER = Step("build_staging_layer", tuple(STAGING), store_tables)
WAREHOUSE_CORE = Step(
    "build_warehouse_core", (*DIMENSIONS, "fact_order_item"), store_star
)
ADDITIONAL_FACTS = Step(
    "build_additional_facts",
    ("fact_payment", "fact_review", "fact_delivery"),
    store_star,
)
MART_LAYER = Step("build_marts", tuple(MARTS), store_tables)

STEPS = (STAGING_LAYER, WAREHOUSE_CORE, ADDITIONAL_FACTS, MART_LAYER)

# Built on request only.
SALES_CUBE = Step("build_sales_cube", ("mart_olap_sales_cube",), store_tables)


def get_pending_steps(snapshot: Snapshot) -> list[Step]:
    """Return the steps that have at least one outdated table."""
    return [step for step in STEPS if step.outdated(snapshot)]


def _run_steps(warehouse: Warehouse, steps: Sequence[Step]) -> None:
    for step in steps:
        with warehouse.commit() as commit:
            step.run(commit)


def rebuild_outdated(warehouse: Warehouse) -> None:
    """Rebuild only the tables whose inputs have changed, one step at a time."""
    for step in STEPS:
        with warehouse.commit() as commit:
            step.run(commit, only=step.outdated(commit))


def build(warehouse: Warehouse, steps: Sequence[Step] = STEPS) -> JobRun:
    """Run `steps` on the loaded raw layer as one logged job, overwriting their existing tables."""
    with logged_run(warehouse, steps[0].name if len(steps) == 1 else "build") as run:
        _run_steps(warehouse, steps)
    return run


def resume(warehouse: Warehouse) -> JobRun:
    """Resume an interrupted build or process new raw rows, skipping up-to-date tables."""
    with logged_run(warehouse, "resume") as run:
        rebuild_outdated(warehouse)
    return run


def full_refresh(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str,
    manifest: Mapping[str, str] = MANIFEST,
    as_of: date | None = None,
) -> JobRun:
    """Rebuild the raw layer, staging layer, star schema and marts from CSV extracts.

    Changed products and sellers get a new version effective from `as_of`, which defaults to today.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    with logged_run(warehouse, "full_refresh") as run:
        replace_raw_layer(warehouse, run, source_folder, manifest)
        with warehouse.commit() as commit:
            set_load_date(commit, as_of or commit.started_at.date())
        _run_steps(warehouse, STEPS)
    return run
