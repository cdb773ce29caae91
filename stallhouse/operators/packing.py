"""Lossless binary encoding of ID columns to reduce shuffle size.

Spark's shuffle codec only compresses recently repeated bytes, so hex strings take twice the space
of the bytes they represent. A packed ID is a tag byte followed by the decoded bytes if the ID is
lowercase hex, or by the original text otherwise. Packed IDs are equal if and only if the original
strings are equal.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HEX, _TEXT = "X'00'", "X'01'"


def _get_id_columns(df: DataFrame, data_type: str) -> list[str]:
    return [
        column
        for column, dtype in df.dtypes
        if column.endswith("_id") and dtype == data_type
    ]


def _pack_id(column: str) -> Column:
    is_hex = rf"octet_length({column}) % 2 = 0 AND {column} RLIKE r'\A[0-9a-f]*\z'"
    return F.expr(
        f"if({is_hex}, concat({_HEX}, unhex({column})), concat({_TEXT}, BINARY({column})))"
    )


def _unpack_id(column: str) -> Column:
    payload = f"substring({column}, 2)"
    return F.expr(
        f"if(substring({column}, 1, 1) = {_HEX}, lower(hex({payload})), STRING({payload}))"
    )


def pack_ids(df: DataFrame) -> DataFrame:
    """Pack every string column ending in `_id`, leaving already packed columns unchanged."""
    return df.withColumns(
        {column: _pack_id(column) for column in _get_id_columns(df, "string")}
    )


def unpack_ids(df: DataFrame) -> DataFrame:
    """Decode the columns encoded by `pack_ids` back to strings."""
    return df.withColumns(
        {column: _unpack_id(column) for column in _get_id_columns(df, "binary")}
    )
