"""Durations and date keys. Timestamps are TIMESTAMP_NTZ, so the session time zone has no effect."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def days_between(start: str, end: str) -> Column:
    """Return wall-clock days between timestamp columns, rounded half away from zero to 2 decimals.

    Integer division by 432 seconds (0.005 days) keeps the arithmetic exact.
    """
    return F.expr(
        f"CAST((({end} - {start}) DIV INTERVAL 432 SECONDS) * 0.005 AS DECIMAL(18, 2))"
    )


def seconds_between(start: str, end: str) -> Column:
    """Return wall-clock seconds between two timestamp columns, including fractional seconds."""
    return F.expr(f"DOUBLE(CAST({end} - {start} AS DECIMAL(20, 6)))")


def date_key(date: str) -> Column:
    """Convert a date or timestamp column to an integer yyyyMMdd key.

    Doubles are exact in this range. With integer arithmetic, the overflow checks for a fact
    table's five date keys delay JVM compilation of the stage by many seconds.
    """
    return F.expr(f"INT(year({date}) * 10000D + month({date}) * 100D + day({date}))")


def date_from_key(key: str) -> Column:
    """Convert a yyyyMMdd key column to a date without joining to the date dimension."""
    return F.expr(f"make_date({key} DIV 10000, {key} DIV 100 % 100, {key} % 100)")


def month_name(date: Column | str) -> Column:
    """Return the full English name of the date's month."""
    return F.date_format(date, "MMMM")


def timestamp_literal(timestamp: datetime) -> Column:
    """Return `timestamp` as a TIMESTAMP_NTZ literal with the same wall-clock time."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp:%Y-%m-%d %H:%M:%S.%f}'")
