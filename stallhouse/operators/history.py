"""Slowly changing dimensions (SCD).

A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive). An update is a member's
full record, with its effective date in `valid_from` and an `update_id` increasing in arrival order.

Updates and facts are reduced to a daily grain first, so every window covers at most a few rows per
member and calendar day. This bounds the window size even for hot keys.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallhouse.functions.text import first_match, record_hash
from stallhouse.operators.joins import lookup_join, union_all
from stallhouse.operators.keys import get_latest_rows

END_OF_TIME = "DATE '9999-12-31'"
VERSION_COLUMNS = ("valid_from", "valid_to", "is_current", "record_hash", "is_initial")


def create_initial_versions(
    members: DataFrame, tracked_columns: Sequence[str], valid_from: Column
) -> DataFrame:
    """Initialize the history with one current version per member."""
    return members.withColumns(
        {
            "valid_from": valid_from,
            "valid_to": F.expr(END_OF_TIME),
            "is_current": F.lit(True),
            "record_hash": record_hash(*tracked_columns),
            "is_initial": F.lit(True),
        }
    )


def _close_versions(
    versions: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy(key).orderBy("valid_from")
    )
    return versions.withColumns(
        {
            "valid_to": F.coalesce(next_valid_from, F.expr(END_OF_TIME)),
            "is_current": F.isnull(next_valid_from),
            "record_hash": record_hash(*tracked_columns),
        }
    )


def build_versions(
    states: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build a version per change in the tracked columns, from one row per key and `valid_from`."""
    values = F.struct(*tracked_columns)
    previous = F.lag(values).over(Window.partitionBy(key).orderBy("valid_from"))
    changes = states.withColumn("_unchanged", F.equal_null(values, previous)).filter(
        "NOT _unchanged"
    )
    return _close_versions(changes.drop("_unchanged"), key, tracked_columns)


def validate_updates(dimension: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Add a `quarantine_reason` to updates that lack a key or predate their member's first load."""
    start_dates = dimension.filter("is_initial").selectExpr(key, "valid_from AS _start")
    reason = first_match(
        {"null_key": f"{key} IS NULL", "too_early": "valid_from < _start"}
    )
    return (
        lookup_join(updates, start_dates, key)
        .withColumn("quarantine_reason", reason)
        .drop("_start")
    )


def apply_scd2_snapshot(
    versions: DataFrame,
    snapshot: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    load_date: date,
) -> DataFrame:
    """Merge a `snapshot` of initial versions into an SCD Type 2 history as of `load_date`.

    New members are inserted as is. A changed hash opens a new version on `load_date`. If the hash
    is unchanged, or the current version starts on or after that date, it is overwritten in place.
    Existing versions are never deleted or re-dated, and members missing from the snapshot are kept.
    """
    attributes = [
        name for name in snapshot.columns if name not in (key, *VERSION_COLUMNS)
    ]
    values = f"struct({', '.join(attributes)})"
    incoming = snapshot.selectExpr(
        key, f"{values} _new", "record_hash _hash", "valid_from _first"
    )
    load_date_sql = f"DATE '{load_date.isoformat()}'"
    versions_sql = f"""CASE
        WHEN valid_from IS NULL THEN array(struct(_first AS valid_from, true AS is_initial, _new))
        WHEN _new IS NULL OR NOT is_current
            THEN array(struct(valid_from, is_initial, {values} _new))
        WHEN _hash = record_hash OR valid_from >= {load_date_sql}
            THEN array(struct(valid_from, is_initial, _new))
        ELSE array(
            struct(valid_from, is_initial, {values} _new),
            struct({load_date_sql} AS valid_from, false AS is_initial, _new))
    END"""
    merged = versions.join(incoming, key, "full").selectExpr(
        key, f"inline({versions_sql})"
    )
    flattened = merged.select(key, "valid_from", "is_initial", "_new.*")
    return _close_versions(flattened, key, tracked_columns).select(*snapshot.columns)


def replay_scd2_updates(
    loaded_versions: DataFrame,
    updates: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Rebuild an SCD Type 2 history by replaying all `updates` over `loaded_versions`.

    The highest `update_id` per key and day is kept, and updates that `validate_updates` would
    quarantine are ignored. A later load overrides the updates only if it changed a tracked column
    that they also contain; other tracked columns always come from the loads. The result has no
    surrogate keys. It depends only on the set of updates, so late and duplicate updates are safe.
    """
    attributes = [
        name for name in updates.columns if name not in ("update_id", key, "valid_from")
    ]
    load_only_columns = [name for name in tracked_columns if name not in attributes]
    key_window = Window.partitionBy(key)
    record = F.struct(*attributes)
    shared_values = F.struct(*(n for n in tracked_columns if n in attributes))
    loads = loaded_versions.select(
        key,
        "valid_from",
        *load_only_columns,
        record.alias("_record"),
        shared_values.alias("_seen"),
    )
    daily_updates = get_latest_rows(updates, [key, "valid_from"], ["update_id"])
    update_events = daily_updates.select(
        key, "valid_from", record.alias("_record"), F.lit(True).alias("_is_edit")
    )
    ordered_window = key_window.orderBy("valid_from", "_is_edit")
    previous_load = F.last("_seen", True).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_unchanged_load = F.col("_seen") == previous_load
    states = (
        union_all([loads, update_events])
        .withColumn(
            "_record", F.when(is_unchanged_load, None).otherwise(F.col("_record"))
        )
        .withColumns(
            {
                "_start": F.min(F.expr("if(_is_edit, NULL, valid_from)")).over(
                    key_window
                ),
                "_next": F.lead("valid_from").over(ordered_window),
                **{
                    name: F.last(name, True).over(ordered_window)
                    for name in ("_record", *load_only_columns)
                },
            }
        )
        .filter(
            "valid_from >= coalesce(_start, valid_from) AND NOT valid_from <=> _next"
        )
        .selectExpr(
            key,
            "valid_from",
            "_record.*",
            *load_only_columns,
            "valid_from <=> _start AS is_initial",
        )
    )
    return build_versions(states, key, tracked_columns)


def apply_scd1_corrections(
    versions: DataFrame, corrections: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Overwrite `columns` in all versions of a corrected member (SCD Type 1), even with nulls.

    Adds a `was_corrected` flag indicating whether the row changed.
    """
    values = F.struct(*columns)
    corrected = F.coalesce("_correction", values)
    return (
        versions.join(corrections.select(key, values.alias("_correction")), key, "left")
        .withColumn("was_corrected", corrected != values)
        .withColumns({column: corrected[column] for column in columns})
        .select(*versions.columns, "was_corrected")
    )


def as_of(
    df: DataFrame, key: str, date_column: str, *histories: DataFrame
) -> DataFrame:
    """As-of join `df`, which has one row per key and date, to the versions valid on each date.

    Each history has the key, `valid_from`, `valid_to` and the attributes to add. Rows and versions
    are unioned and forward-filled by date, which avoids a range join against every version.
    """
    events = [df.withColumn("_is_day", F.lit(True))]
    ordered_window = Window.partitionBy(key).orderBy(date_column, "_is_day")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    latest_versions, attributes = {}, []
    for index, history in enumerate(histories):
        version = f"_version{index}"
        columns = [
            name
            for name in history.columns
            if name not in (key, "valid_from", "valid_to")
        ]
        struct_sql = f"struct(valid_to, {', '.join(columns)}) AS {version}"
        events.append(
            history.selectExpr(key, f"valid_from AS {date_column}", struct_sql)
        )
        latest_versions[version] = F.last(version, ignorenulls=True).over(
            running_window
        )
        attributes += [
            f"if({date_column} < {version}.valid_to, {version}.{name}, NULL) AS {name}"
            for name in columns
        ]
    merged = union_all(events).withColumns(latest_versions)
    return merged.filter("_is_day").selectExpr(*df.columns, *attributes)


def find_invalid_versions(dimension: DataFrame, key: str) -> DataFrame:
    """Return versions followed by a gap or an overlap, or with an incorrect `is_current` flag."""
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy(key).orderBy("valid_from")
    )
    is_valid = (
        f"valid_to = coalesce(_following, {END_OF_TIME}) AND is_current = isnull(_following)"
        " AND NOT valid_from <=> _following"
    )
    versions = dimension.withColumn("_following", next_valid_from)
    return versions.filter(f"({is_valid}) IS NOT TRUE").drop("_following")
