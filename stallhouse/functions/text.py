"""Text cleaning and labelling. Trimming removes plain spaces only, never tabs or line breaks."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_BREAK = r"([^\p{L}\p{Nd}])"


def title_case(text: Column) -> Column:
    """Capitalize every run of letters or digits.

    Spark's `initcap` only starts a word after a space, so it gets "D'Oeste" wrong. As a workaround,
    a space is inserted after each delimiter before the call and removed afterwards.
    """
    spaced = F.regexp_replace(text, _WORD_BREAK, "$1 ")
    return F.regexp_replace(F.initcap(spaced), f"{_WORD_BREAK} ", "$1")


def trim_or_default(text: Column | str, default: Column) -> Column:
    """Return the trimmed text, or `default` if the result is null or empty."""
    return F.coalesce(F.nullif(F.trim(text), F.lit("")), default)


def first_match(rules: Mapping[str, str]) -> Column:
    """Return the first label in `rules` whose SQL condition is true, or null if none matches."""
    (label, condition), *remaining_rules = rules.items()
    result = F.when(F.expr(condition), label)
    for label, condition in remaining_rules:
        result = result.when(F.expr(condition), label)
    return result


def record_hash(*columns: str) -> Column:
    """Return the MD5 hash of the columns joined by "|", treating nulls as empty strings."""
    return F.md5(F.array_join(F.array(*columns), "|", ""))
