"""Merge change feeds into the slowly changing product and seller dimensions.

Updates are stored in a table named after their feed. A merge replays the full feed history for only
the dimension members that have new updates, and writes only their versions.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallhouse.functions.dates import timestamp_literal
from stallhouse.model import history, rules
from stallhouse.model.star import DIMENSIONS
from stallhouse.operators.constraints import enforce
from stallhouse.operators.history import (
    find_invalid_versions,
    apply_scd1_corrections,
    replay_scd2_updates,
    validate_updates,
)
from stallhouse.operators.joins import semi_join, prefilter_by_keys, anti_join
from stallhouse.operators.keys import (
    get_latest_rows,
    get_quarantined_rows,
    get_conflict_free_rows,
    with_stable_key,
    with_surrogate_key,
)
from stallhouse.plans.surrogate_keys import get_key_high_watermark
from stallhouse.session import run_in_parallel, materialize, scratch_folder
from stallhouse.sources.schemas import SOURCE_TABLES, Tables
from stallhouse.storage.audit import logged_run
from stallhouse.storage.warehouse import Commit, Warehouse


@dataclass(frozen=True)
class ChangeFeed:
    """A feed of full-record updates and the transform that maps them to dimension changes."""

    name: str
    dimension: str
    key: str
    changes: Callable[[DataFrame, Tables], DataFrame]

    @property
    def loads(self) -> str:
        """Name of the baseline table of versions created by loads alone, kept once updates exist."""
        return f"loads_of_{self.dimension}"

    def versions(
        self, baseline_df: DataFrame, updates_df: DataFrame, tables: Tables
    ) -> DataFrame:
        """Replay `updates_df` on `baseline_df` and return SCD2 versions without surrogate keys."""
        changes_df = self.changes(updates_df, tables)
        return replay_scd2_updates(
            baseline_df, changes_df, self.key, DIMENSIONS[self.dimension].tracked
        )


PRODUCT_FEED = ChangeFeed(
    "product_updates", "dim_product", "product_id", history.product_changes
)
SELLER_FEED = ChangeFeed(
    "seller_updates", "dim_seller", "seller_id", history.seller_changes
)
FEEDS = {feed.name: feed for feed in (PRODUCT_FEED, SELLER_FEED)}
FEEDS_BY_DIMENSION = {feed.dimension: feed for feed in FEEDS.values()}

CORRECTIONS_TABLE = "product_corrections"

# Update IDs for snapshot changes count up from here to avoid colliding with the feeds' own IDs.
_SNAPSHOT_ID_BASE = -(2**62)


def _last_snapshot_id(commit: Commit, feed: ChangeFeed) -> int:
    if feed.name not in commit:
        return _SNAPSHOT_ID_BASE
    snapshot_updates_df = commit[feed.name].filter(
        F.col("update_id") < _SNAPSHOT_ID_BASE // 2
    )
    return snapshot_updates_df.agg(F.max("update_id")).first()[0] or _SNAPSHOT_ID_BASE


def with_corrections(
    tables: Tables, dimension: str, versions_df: DataFrame
) -> DataFrame:
    """Apply any stored SCD Type 1 corrections to newly built dimension versions."""
    if dimension != PRODUCT_FEED.dimension or CORRECTIONS_TABLE not in tables:
        return versions_df
    key = PRODUCT_FEED.key
    columns = rules.PRODUCT_SCD1_COLUMNS
    return apply_scd1_corrections(
        versions_df, tables[CORRECTIONS_TABLE], key, columns
    ).drop("was_corrected")


def _apply_updates(commit: Commit, feed: ChangeFeed, new_updates_df: DataFrame) -> None:
    """Apply the updates that were just appended to the feed table to the dimension."""
    dim_spec = DIMENSIONS[feed.dimension]
    # Before the first merge, all versions come from loads, so both tables can share the same files.
    commit.tables.setdefault(feed.loads, commit.tables[feed.dimension])
    table_names = [feed.dimension, feed.loads, feed.name]
    table_names += [CORRECTIONS_TABLE] if feed == PRODUCT_FEED else []
    filtered_tables = {
        name: prefilter_by_keys(commit[name], new_updates_df, feed.key)
        for name in table_names
        if name in commit
    }
    existing_df = filtered_tables[feed.dimension]

    def upsert_versions() -> None:
        versions_df = feed.versions(
            filtered_tables[feed.loads], filtered_tables[feed.name], commit
        )
        versions_df = with_corrections(filtered_tables, feed.dimension, versions_df)
        high_watermark = get_key_high_watermark(
            commit, feed.dimension, dim_spec.surrogate_key
        )
        keyed_df = with_stable_key(
            versions_df,
            existing_df,
            dim_spec.surrogate_key,
            dim_spec.grain,
            high_watermark,
        )
        timestamped_df = keyed_df.withColumn(
            "created_at", timestamp_literal(commit.started_at)
        )
        upserted_df = commit.upsert(feed.dimension, timestamped_df, [feed.key])
        enforce(
            {
                f"{feed.dimension}: unbroken history": find_invalid_versions(
                    upserted_df, feed.key
                )
            }
        )

    def quarantine_rejected() -> None:
        dated_df = new_updates_df.selectExpr("*", "change_date AS valid_from")
        rejected_df = validate_updates(existing_df, dated_df, feed.key).filter(
            "quarantine_reason IS NOT NULL"
        )
        commit.append(f"quarantine_{feed.name}", rejected_df.drop("valid_from"))

    run_in_parallel(commit.spark, [upsert_versions, quarantine_rejected])


def merge_updates(commit: Commit, feed: ChangeFeed, updates_df: DataFrame) -> None:
    """Merge SCD Type 2 updates in any order, preserving the surrogate keys of retained versions.

    Updates with a null key, or dated before their member's first version, are quarantined.
    """
    if feed.name in commit:
        processed_df = prefilter_by_keys(commit[feed.name], updates_df, "update_id")
        updates_df = anti_join(updates_df, processed_df, "update_id")
    _apply_updates(commit, feed, commit.append(feed.name, updates_df.distinct()))


def update_history(
    warehouse: Warehouse, feed: ChangeFeed, updates_df: DataFrame
) -> None:
    """Run `merge_updates` as a logged job. The dimension table must already exist."""
    with logged_run(warehouse, f"merge_{feed.name}"), warehouse.commit() as commit:
        merge_updates(commit, feed, updates_df)


def merge_snapshot(
    warehouse: Warehouse, feed: ChangeFeed, snapshot_df: DataFrame, snapshot_date: date
) -> None:
    """Merge a full extract as SCD Type 2 changes, for a source without a change feed.

    `snapshot_df` has the raw table's columns. A member that is new, or whose record hash differs
    from its version on `snapshot_date`, gets a version effective from that date. Members missing
    from the snapshot are left unchanged. Rows with a null or conflicting key are quarantined.

    Unchanged records are also stored, so a late-arriving snapshot applies only until the next one.
    """
    key = [feed.key]
    tracked_cols = DIMENSIONS[feed.dimension].tracked
    job_name = f"merge_{feed.dimension}_snapshot"
    with logged_run(warehouse, job_name, snapshot_date), warehouse.commit() as commit:
        dated_df = snapshot_df.select(F.lit(snapshot_date).alias("change_date"), "*")
        cleaned_df = feed.changes(dated_df, commit)
        accepted_df = get_conflict_free_rows(cleaned_df, key)
        quarantined_df = get_quarantined_rows(cleaned_df, accepted_df, key)
        commit.append(f"quarantine_{feed.dimension}_snapshots", quarantined_df)

        deduplicated_df = get_latest_rows(
            semi_join(dated_df, accepted_df, *key), key, ["change_date"]
        )
        updates_df = with_surrogate_key(
            deduplicated_df, "update_id", key, _last_snapshot_id(commit, feed)
        )
        updates_df = commit.append(
            feed.name, updates_df.select(*SOURCE_TABLES[feed.name])
        )

        is_effective = (F.col("valid_from") <= snapshot_date) & (
            F.col("valid_to") > snapshot_date
        )
        compare_cols = [
            *key,
            *(column for column in tracked_cols if column in cleaned_df.columns),
        ]
        effective_df = commit[feed.dimension].filter(is_effective)
        changed_df = anti_join(
            feed.changes(updates_df, commit), effective_df, *compare_cols
        )
        with scratch_folder(commit.spark) as scratch:
            _apply_updates(
                commit,
                feed,
                materialize(semi_join(updates_df, changed_df, *key), scratch),
            )


def correct_products(warehouse: Warehouse, updates_df: DataFrame) -> DataFrame:
    """Overwrite untracked attributes in all versions with each product's latest update (SCD Type 1).

    Corrections are persisted, so they survive rebuilds and are not reverted by older updates.
    Only the rows of products that changed are written and returned.
    """
    key = PRODUCT_FEED.key
    order_cols = ["valid_from", "update_id"]
    with logged_run(warehouse, "correct_products"), warehouse.commit() as commit:
        changes_df = PRODUCT_FEED.changes(updates_df, commit)
        corrections_df = changes_df.select(
            key, *order_cols, *rules.PRODUCT_SCD1_COLUMNS
        )
        if CORRECTIONS_TABLE in commit:
            corrections_df = corrections_df.unionByName(
                prefilter_by_keys(commit[CORRECTIONS_TABLE], updates_df, key)
            )
        latest_df = commit.upsert(
            CORRECTIONS_TABLE, get_latest_rows(corrections_df, [key], order_cols), [key]
        )

        versions_df = semi_join(commit[PRODUCT_FEED.dimension], latest_df, key)
        has_changed = F.max("was_corrected").over(Window.partitionBy(key))
        corrected_df = (
            apply_scd1_corrections(
                versions_df, latest_df, key, rules.PRODUCT_SCD1_COLUMNS
            )
            .withColumn("was_corrected", has_changed)
            .filter("was_corrected")
        )
        return commit.upsert(
            PRODUCT_FEED.dimension, corrected_df.drop("was_corrected"), [key]
        )
