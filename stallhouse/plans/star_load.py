"""Load dimensions and facts, quarantine rows with key violations, and verify constraints."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse.functions.dates import timestamp_literal
from stallhouse.model import rules
from stallhouse.model.catalog import Model, ValidatedModel
from stallhouse.model.facts import PARTITION_COLUMN
from stallhouse.model.star import DIMENSIONS, FACTS, STAR_TABLES
from stallhouse.operators import constraints
from stallhouse.operators.history import find_invalid_versions, apply_scd2_snapshot
from stallhouse.operators.keys import with_stable_key
from stallhouse.operators.packing import pack_ids, unpack_ids
from stallhouse.plans.history import FEEDS_BY_DIMENSION, ChangeFeed, with_corrections
from stallhouse.plans.surrogate_keys import get_key_high_watermark
from stallhouse.session import run_in_parallel, materialize, scratch_folder
from stallhouse.sources.schemas import RAW_TABLES, Tables
from stallhouse.storage.warehouse import Commit, Snapshot

# Tables that depend on each join. The join is computed once when several are loaded together.
_SHARED_JOINS = {
    "sold_items": {"dim_product", "dim_seller", "fact_order_item"},
    "keyed_orders": set(FACTS),
}

# Orders with their surrogate keys, persisted for later fact loads, and their upstream tables.
_KEYED_ORDERS_TABLE = "orders_for_facts"
_ORDER_INPUTS = ("raw_orders", "stg_orders", "dim_customer", "dim_order_status")

_LOAD_DATE_MARKER = "load_date"


def get_quarantine_table_name(table: str) -> str:
    """Return the name of the table holding staged rows rejected from a dimension or fact."""
    return f"quarantine_{table}"


def set_load_date(commit: Commit, load_date: date) -> None:
    """Record the raw layer's as-of date. Without it, new SCD2 versions start on the build date."""
    commit.markers[_LOAD_DATE_MARKER] = [
        load_date.isoformat(),
        commit.versions(RAW_TABLES),
    ]


def _get_load_date(commit: Commit) -> date:
    load_date, versions = commit.markers.get(_LOAD_DATE_MARKER, (None, None))
    is_marker_current = versions == commit.versions(RAW_TABLES)
    return (
        date.fromisoformat(load_date) if is_marker_current else commit.started_at.date()
    )


def _with_history(
    commit: Commit, feed: ChangeFeed, incoming_df: DataFrame
) -> DataFrame:
    """Return the dimension's existing SCD2 history with `incoming_df` applied."""
    existing_df = commit[feed.dimension]
    tracked_cols = DIMENSIONS[feed.dimension].tracked
    if feed.name not in commit:
        return apply_scd2_snapshot(
            existing_df, incoming_df, feed.key, tracked_cols, _get_load_date(commit)
        )
    load_history_df = (
        commit[feed.loads] if feed.loads in commit else existing_df.filter("is_initial")
    )
    # A member previously seen only in the change feed keeps its original start date.
    start_dates_df = existing_df.groupBy(feed.key).agg(
        F.min("valid_from").alias("start")
    )
    snapshot_df = incoming_df.join(start_dates_df, feed.key, "left")
    snapshot_df = snapshot_df.withColumn(
        "valid_from", F.coalesce("start", "valid_from")
    ).drop("start")
    load_history_df = apply_scd2_snapshot(
        load_history_df, snapshot_df, feed.key, tracked_cols, _get_load_date(commit)
    )
    versions_df = feed.versions(
        commit.replace(feed.loads, load_history_df), commit[feed.name], commit
    )
    return versions_df.select(*incoming_df.columns)


def _merge_with_stored_dimension(commit: Commit, name: str, df: DataFrame) -> DataFrame:
    """Apply the existing history, corrections and surrogate keys to a rebuilt dimension."""
    spec = DIMENSIONS[name]
    members_df = df.drop(spec.surrogate_key)
    if spec.tracked:
        members_df = _with_history(commit, FEEDS_BY_DIMENSION[name], members_df)
    members_df = pack_ids(with_corrections(commit, name, members_df))
    existing_df = pack_ids(commit[name])
    high_watermark = get_key_high_watermark(commit, name, spec.surrogate_key)
    return unpack_ids(
        with_stable_key(
            members_df, existing_df, spec.surrogate_key, spec.grain, high_watermark
        )
    )


def _sort_partitions_by_date(df: DataFrame) -> DataFrame:
    """Sort orders by date within each partition to improve file and shuffle compression."""
    return df.sortWithinPartitions(
        "purchase_date",
        "order_approved_date",
        "order_delivered_customer_date_only",
        "order_id",
    )


def _get_or_build_keyed_orders(commit: Commit, model: Model) -> DataFrame:
    """Return the stored `keyed_orders`, rebuilding it only if it is missing or an input changed."""
    marker = f"built:{_KEYED_ORDERS_TABLE}"
    versions = commit.versions(_ORDER_INPUTS)
    if _KEYED_ORDERS_TABLE not in commit or commit.markers.get(marker) != versions:
        commit.replace(
            _KEYED_ORDERS_TABLE, _sort_partitions_by_date(model["keyed_orders"])
        )
        commit.markers[marker] = versions
    return commit[_KEYED_ORDERS_TABLE]


def _store_table(commit: Commit, model: Model, name: str) -> None:
    df = model.derive(name)
    if name in DIMENSIONS and name in commit and name != "dim_date":
        df = _merge_with_stored_dimension(commit, name, df)
    if STAR_TABLES[name].staged:
        df = df.withColumn("created_at", timestamp_literal(commit.started_at))
    commit.replace(name, df, partition_by=[PARTITION_COLUMN] if name in FACTS else [])


def _store_quarantine(commit: Commit, model: ValidatedModel, name: str) -> None:
    spec = STAR_TABLES[name]
    if spec.staged in rules.NON_UNIQUE_KEY_TABLES:
        null_keys_df = constraints.find_null_violations(
            model[spec.staged], spec.natural_key
        )
        rejected_df = null_keys_df.withColumn("quarantine_reason", F.lit("null_key"))
    else:
        rejected_df = model.left_out(spec.staged)
    commit.replace(get_quarantine_table_name(name), rejected_df)


def find_key_violations(tables: Tables, name: str) -> dict[str, DataFrame]:
    """Return the violations of each not-null, unique and foreign key constraint on a star table."""
    spec, df = STAR_TABLES[name], tables[name]
    surrogate_key = spec.surrogate_key
    violations = {
        "required columns": constraints.find_null_violations(
            df, [surrogate_key, *spec.grain]
        ),
        f"unique {surrogate_key}": constraints.find_duplicate_keys(df, [surrogate_key]),
    }
    if spec.tracked:
        violations["unbroken history"] = find_invalid_versions(df, *spec.natural_key)
    elif spec.staged not in rules.NON_UNIQUE_KEY_TABLES:
        violations[f"unique {', '.join(spec.grain)}"] = constraints.find_duplicate_keys(
            df, spec.grain
        )
    for dimension in spec.dimensions:
        foreign_key = DIMENSIONS[dimension].surrogate_key
        violations[f"foreign {foreign_key}"] = constraints.find_orphan_keys(
            df, tables[dimension], foreign_key
        )
    return {
        f"{name}: {constraint}": invalid_df
        for constraint, invalid_df in violations.items()
    }


def _verify_keys(tables: Tables, name: str) -> None:
    constraints.enforce(find_key_violations(tables, name))


def verify_star(snapshot: Snapshot) -> None:
    """Raise `ConstraintError` if a stored dimension or fact violates a key constraint."""
    run_in_parallel(
        snapshot.spark, [partial(_verify_keys, snapshot, name) for name in STAR_TABLES]
    )


def store_star(commit: Commit, names: Sequence[str], verify: bool = True) -> None:
    """Write the named dimensions and facts, plus any missing dimensions the facts reference.

    Facts look up their foreign keys in the stored dimensions. Existing dimensions keep their
    surrogate keys, so facts that have not been rebuilt yet never reference the wrong member.
    """
    spark = commit.spark
    facts = [name for name in FACTS if name in names]
    missing_dims = {
        name for fact in facts for name in FACTS[fact].dimensions if name not in commit
    }
    dimensions = [name for name in DIMENSIONS if name in names or name in missing_dims]

    def build_write_tasks(tables: Sequence[str]) -> list[partial]:
        return [partial(_store_table, commit, model, name) for name in tables]

    def build_post_write_tasks(tables: Sequence[str]) -> list[partial]:
        staged_tables = [name for name in tables if STAR_TABLES[name].staged]
        checks = [partial(_verify_keys, commit, name) for name in tables if verify]
        return [
            partial(_store_quarantine, commit, model, name) for name in staged_tables
        ] + checks

    independent_dims = [
        name for name in dimensions if name not in _SHARED_JOINS["sold_items"]
    ]
    sales_based_dims = [name for name in dimensions if name not in independent_dims]
    with scratch_folder(spark) as scratch:
        model = ValidatedModel(commit, scratch)

        def materialize_if_shared(join_name: str) -> None:
            if len(_SHARED_JOINS[join_name] & {*dimensions, *facts}) > 1:
                model.reuse(join_name, materialize(model[join_name], scratch))

        def materialize_shared_orders() -> None:
            if facts and "stg_orders" in commit:
                model.reuse("keyed_orders", _get_or_build_keyed_orders(commit, model))
            else:
                materialize_if_shared("keyed_orders")

        def materialize_shared_items() -> None:
            if sales_based_dims and "fact_order_item" in facts:
                model.reuse(
                    "keyed_items",
                    materialize(
                        _sort_partitions_by_date(model["keyed_items"]), scratch
                    ),
                )
                model.reuse("sold_items", model["keyed_items"])
            else:
                materialize_if_shared("sold_items")

        validated_inputs = (
            ["accepted_orders"]
            if sales_based_dims or (facts and independent_dims)
            else []
        )
        if sales_based_dims or {"fact_order_item", "fact_delivery"} & set(facts):
            validated_inputs.append("accepted_items")

        # Each group of parallel tasks reads only the output of earlier groups.
        run_in_parallel(
            spark,
            [
                *build_write_tasks(independent_dims),
                *(partial(model.derive, n) for n in validated_inputs),
            ],
        )
        materialize_shared_orders()
        materialize_shared_items()
        run_in_parallel(spark, build_write_tasks(sales_based_dims))
        run_in_parallel(
            spark, [*build_write_tasks(facts), *build_post_write_tasks(dimensions)]
        )
        run_in_parallel(spark, build_post_write_tasks(facts))
