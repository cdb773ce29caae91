"""Prefilter rows by key with a Bloom filter, so that non-matching rows avoid a shuffle.

The filter is a table of at most `WORDS` rows, so it can always be broadcast. It has no false
negatives. With many millions of keys the false positive rate grows, which costs time but does not
affect results, because candidate rows are then compared exactly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 19


def _key_hash_sql(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(key)})"


def _word_index_sql(hash_sql: str) -> str:
    return f"pmod({hash_sql}, {WORDS})"


def _bit_mask_sql(hash_sql: str) -> str:
    bit_positions = (
        f"INT(shiftright({hash_sql}, {shift}) & 63)" for shift in (40, 46, 52)
    )
    return f"({' | '.join(f'shiftleft(1L, {position})' for position in bit_positions)})"


def hash_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each row's `key_hash`. The hash depends on the data types of the key columns."""
    return rows.selectExpr(f"{_key_hash_sql(key)} AS key_hash")


def build_bloom_filter(hashes: DataFrame) -> DataFrame:
    """Build a Bloom filter from the output of `hash_keys`."""
    hashes_by_word = hashes.groupBy(F.expr(f"{_word_index_sql('key_hash')} AS _word"))
    return hashes_by_word.agg(F.expr(f"bit_or({_bit_mask_sql('key_hash')}) AS _bits"))


def build_duplicate_bloom_filter(
    rows: DataFrame, key: Sequence[str], threshold: int = 1
) -> DataFrame:
    """Build a Bloom filter of the keys with more than `threshold` rows; nulls compare equal."""
    counts_df = hash_keys(rows, key).groupBy("key_hash").count()
    return build_bloom_filter(counts_df.filter(f"count > {threshold}"))


def split_by_bloom_filter(
    rows: DataFrame, bloom_filter: DataFrame, key: Sequence[str], also: str = "false"
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those matching the Bloom filter or the SQL predicate `also`, and the rest."""
    hash_sql = _key_hash_sql(key)
    joined_df = rows.join(
        F.broadcast(bloom_filter),
        F.expr(f"{_word_index_sql(hash_sql)} = _word"),
        "left",
    )
    is_candidate = F.expr(
        f"((_bits & {_bit_mask_sql(hash_sql)}) = {_bit_mask_sql(hash_sql)} OR {also}) IS TRUE"
    )
    candidates_df = joined_df.filter(is_candidate)
    unmatched_df = joined_df.filter(~is_candidate)
    return candidates_df.select(*rows.columns), unmatched_df.select(*rows.columns)
