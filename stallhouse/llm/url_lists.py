"""Check captures against URL blocklists and allowlists as of the fetch date.

Domain ownership changes, so current lists do not apply to an old crawl. Each list's dated entries
are converted to validity intervals, and an as-of join finds those in effect for each capture.

An entry is a host with an optional path. It also matches the host's subdomains and everything below
the path. Schemes, credentials, ports, queries, fragments and the case of the host are ignored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallhouse.llm.tables import stored
from stallhouse.operators.joins import lookup_join, semi_join

# Entry actions in ascending priority. The highest priority wins a tie.
ACTIONS = ["remove", "allow", "block"]

_DECISION_COLUMNS = ["is_blocked", "list_name", "entry", "valid_from", "valid_to"]
_BEFORE_HOST = r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
_URL = _BEFORE_HOST + r"(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
_IP_ADDRESS = r"^(\[.*|[0-9.]+)$"


def _host_labels(url_column: str) -> Column:
    """Split the URL's host into labels. An IP address is a single label."""
    host = F.btrim(F.lower(F.regexp_extract(url_column, _URL, 1)), F.lit("*."))
    labels = F.when(host.rlike(_IP_ADDRESS), F.array(host)).otherwise(
        F.split(host, r"\.")
    )
    return F.array_remove(labels, "")


def _path_segments(url_column: str) -> Column:
    """Split the URL's path into segments, decoding percent escapes and resolving dot segments."""
    path = F.rtrim(F.regexp_extract(url_column, _URL, 2))
    decoded = F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        resolved = F.when(segment.isin("", "."), acc).when(segment == "..", parent)
        return resolved.otherwise(F.array_append(acc, segment))

    segments = F.split(F.coalesce(decoded, path), "/")
    return F.aggregate(segments, F.array().cast("array<string>"), resolve_segment)


def _format_entry(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert rows of `list_name`, `entry`, `listed_on` and `action` into validity intervals.

    Each interval has a canonical `entry` and one action, and runs from `valid_from` to `valid_to`
    (exclusive, null if still open). Consecutive identical actions are merged. Rows without a host,
    a date or an action in `ACTIONS` are ignored; a null list name is treated as its own list. Rows
    are first reduced to one per day, which bounds the size of each window partition.
    """
    priority = F.array_position(F.lit(ACTIONS), F.lower(F.trim("action"))).cast("int")
    daily_actions = (
        entries.filter(F.size(_host_labels("entry")) > 0)
        .groupBy(
            "list_name",
            _format_entry(_host_labels("entry"), _path_segments("entry")).alias(
                "entry"
            ),
            F.col("listed_on").cast("date").alias("valid_from"),
        )
        .agg(F.get(F.lit(ACTIONS), F.max(priority) - 1).alias("action"))
        .dropna(subset=["valid_from", "action"])
    )
    window = Window.partitionBy("list_name", "entry").orderBy("valid_from")
    return (
        daily_actions.withColumn("before", F.lag("action").over(window))
        .filter("action IS DISTINCT FROM before")
        .withColumn("valid_to", F.lead("valid_from").over(window))
        .filter("action != 'remove'")
        .select("list_name", "entry", "action", "valid_from", "valid_to")
    )


def _find_matching_entries(url_days: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return every listed `entry` matching each `url` and `day`, with its host and path depth."""
    depths = [
        F.zeroifnull(F.max(F.regexp_count("entry", F.lit(sep)))) for sep in (r"\.", "/")
    ]
    max_dots, max_slashes = intervals.agg(*depths).first()
    host = F.slice("labels", -F.col("host_depth"), F.col("host_depth"))
    path = F.slice("segments", 1, F.col("path_depth"))
    candidates = (
        url_days.withColumns(
            {"labels": _host_labels("url"), "segments": _path_segments("url")}
        )
        .filter("size(labels) > 0")
        .selectExpr(
            "*", f"explode(sequence(1, least(size(labels), {max_dots + 1}))) host_depth"
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, least(size(segments), {max_slashes}))) path_depth",
        )
        .select(
            "url",
            "day",
            "host_depth",
            "path_depth",
            _format_entry(host, path).alias("entry"),
        )
    )
    return semi_join(candidates, intervals.select("entry").distinct(), "entry")


def _join_as_of(entry_days: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return every list's active interval for each distinct `entry` and `day`.

    Days and intervals are unioned and scanned in time order, which avoids a Cartesian product of
    each entry's days and intervals.
    """
    lists = intervals.select("entry", "list_name").distinct()
    lookups = lookup_join(
        entry_days.select("entry", "day").distinct(), lists, "entry", how="inner"
    )
    period = F.struct("action", "valid_from", "valid_to").alias("period")
    starts = intervals.select(
        "entry", "list_name", F.col("valid_from").alias("day"), period
    )
    window = Window.partitionBy("entry", "list_name").orderBy("day", "is_asked")
    return (
        lookups.unionByName(starts, allowMissingColumns=True)
        .withColumn("is_asked", F.col("period").isNull())
        .withColumn("period", F.last("period", ignorenulls=True).over(window))
        .filter(
            "is_asked AND period IS NOT NULL AND (day < period.valid_to) IS NOT FALSE"
        )
        .select("entry", "day", "list_name", "period.*")
    )


def with_block_status(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add `is_blocked` and the deciding interval, if any, based on `url` and `fetched_at`.

    Among active entries, the longest host takes precedence, then the longest path. Ties go to
    `block`, then to the list name that sorts last. Captures with a null timestamp use the lists'
    final state. Null or hostless URLs are never blocked, and empty lists block nothing. Every input
    row is returned exactly once, including duplicates. Other columns pass through unless replaced
    by an added column of the same name.
    """
    intervals = stored(build_validity_intervals(entries))
    captures = captures.drop(*_DECISION_COLUMNS)
    day = F.expr("coalesce(date(fetched_at), DATE '9999-12-31') AS day")
    matches = stored(
        _find_matching_entries(captures.select("url", day).distinct(), intervals)
    )
    precedence = F.struct("host_depth", "path_depth", *_DECISION_COLUMNS)
    decisions = (
        lookup_join(
            matches, _join_as_of(matches, intervals), "entry", "day", how="inner"
        )
        .withColumn("is_blocked", F.col("action") == "block")
        .groupBy("url", "day")
        .agg(F.max(precedence).alias("verdict"))
    )
    keyed = captures.select(F.struct("*").alias("capture"), "url", day)
    return lookup_join(keyed, decisions, "url", "day").select(
        "capture.*",
        F.expr("verdict.is_blocked IS TRUE AS is_blocked"),
        *(f"verdict.{name}" for name in _DECISION_COLUMNS[1:]),
    )
