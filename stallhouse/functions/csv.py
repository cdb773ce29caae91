"""Spark SQL expressions for strict CSV parsing.

A fully quoted field may contain commas, line breaks and doubled quotes; backslashes are literal.
An unquoted empty field is null, and a quoted empty field is an empty string.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NEXT_FIELD = r'\G("(?:[^"]++|"")*+"|[^",\r\n]*+),'
_NEEDS_PARSING = r'["\r\n]'

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_UNCLOSED_QUOTE = rf'(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z'

# Quote state flags for a line. At the start of a record, it may leave a quoted field open (OPENS).
# Inside a quoted field, it may end the record (CLOSES) or contain an invalid closing quote (BREAKS).
OPENS, CLOSES, BREAKS = 1, 2, 4

# Required format for each type. Spark's casts are more lenient, e.g. accepting `2018` as a timestamp.
_INTEGER = r"[+-]?[0-9]+"
TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "decimal": _INTEGER + r"(\.[0-9]+)?",
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}


def split_fields(record: str) -> Column:
    """Split a record into raw fields, preserving quotes and stopping at the first malformed field."""
    parsed = f"regexp_extract_all({record} || ',', r'{_NEXT_FIELD}')"
    return F.expr(
        f"if({record} RLIKE r'{_NEEDS_PARSING}', {parsed}, split({record}, ','))"
    )


def is_well_formed(record: str, fields: str, field_count: str) -> str:
    """Return a SQL predicate checking the field count and that the fields cover the whole record."""
    return f"(size({fields}) = {field_count} AND array_join({fields}, ',') = {record})"


def unquote_field(field: str) -> str:
    """Return a SQL expression that unquotes and unescapes a well-formed field."""
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if(startswith({field}, '"'), {unquoted}, nullif({field}, ''))"""


def quote_state_flags(line: str) -> str:
    """Return a SQL expression for a line's bitmask of `OPENS`, `CLOSES` and `BREAKS`."""
    return rf"""IF(NOT contains({line}, '"'), 0Y,
        IF({line} RLIKE r'\A{_UNCLOSED_QUOTE}', {OPENS}Y, 0Y) + CASE
            WHEN {line} RLIKE r'\A{_QUOTED_TEXT}(?:\z|",{_UNCLOSED_QUOTE})' THEN 0Y
            WHEN {line} RLIKE r'\A{_QUOTED_TEXT}"(?:,|\r?\z)' THEN {CLOSES}Y
            ELSE {BREAKS}Y
        END)"""
