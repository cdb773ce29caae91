"""Read and write full CSV extracts: UTF-8, comma-separated, with a header row.

Fields map to columns by position. Null is an empty field, an empty string is two quotes, and
embedded quotes are escaped by doubling. An extract is a single file or a folder of files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallhouse.functions.csv import (
    TYPE_PATTERNS,
    unquote_field,
    is_well_formed,
    split_fields,
)
from stallhouse.sources.records import split_records
from stallhouse.sources.schemas import RAW_TABLES

# Default glob pattern for each raw table's extract. Jobs can override these.
MANIFEST = {
    "raw_customers": "*customers*.csv*",
    "raw_sellers": "*sellers*.csv*",
    "raw_products": "*products*.csv*",
    "raw_category_translation": "*translation*.csv*",
    "raw_orders": "*orders*.csv*",
    "raw_order_items": "*items*.csv*",
    "raw_payments": "*payments*.csv*",
    "raw_reviews": "*reviews*.csv*",
    "raw_geolocation": "*geolocation*.csv*",
}

# Unlike landing batches, extracts may be exports of stored rows, whose timestamps have microseconds.
_TYPE_PATTERNS = TYPE_PATTERNS | {
    "timestamp_ntz": TYPE_PATTERNS["timestamp_ntz"] + r"(\.\d{1,6})?"
}


def _read_string_columns(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    records_df = split_records(spark, [path]).filter("record_no != 1")
    well_formed_sql = is_well_formed("record_text", "fields", str(len(columns)))
    error_message_sql = (
        "'Malformed record in line ' || record_no || ' of ' || source_file"
    )
    validated_df = records_df.withColumn(
        "fields", split_fields("record_text")
    ).selectExpr(
        f"if({well_formed_sql}, fields, raise_error({error_message_sql})) AS fields",
        "source_file",
    )
    column_exprs = [
        f"{unquote_field(f'fields[{index}]')} AS {name}"
        for index, name in enumerate(columns)
    ]
    return validated_df.selectExpr(*column_exprs, "source_file")


def _cast_strict(name: str, data_type: str) -> Column:
    """Cast a string column, failing on invalid values. Spark's CSV reader parses "1,5" as 15."""
    if data_type == "string":
        return F.col(name)
    error_message_sql = f"'Bad value for {name} in ' || source_file || ': ' || {name}"
    matches_pattern_sql = (
        rf"{name} RLIKE r'\A{_TYPE_PATTERNS[data_type.partition('(')[0]]}\z'"
    )
    cast_sql = f"if({matches_pattern_sql}, try_cast({name} AS {data_type}), NULL)"
    value_sql = f"coalesce({cast_sql}, raise_error({error_message_sql}))"
    return F.expr(f"if({name} IS NULL, NULL, {value_sql}) AS {name}")


def read_extract(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read an extract using its raw table's schema, with a `source_file` column appended.

    A malformed record or invalid value fails the job that reads it. Files of any size are read in
    parallel, which rules out the CSV reader's `multiLine` mode. That mode also rewrites line breaks
    in quoted fields and does not detect a file that is truncated inside a quoted field.
    """
    column_types = RAW_TABLES[table]
    strings_df = _read_string_columns(spark, path, list(column_types))
    return strings_df.select(
        *(_cast_strict(name, data_type) for name, data_type in column_types.items()),
        "source_file",
    )


def list_extract_files(spark: SparkSession, path: str) -> DataFrame:
    """List `source_file` paths in the same format as `read_extract`, without reading the files."""
    return spark.read.load(path, "binaryFile").selectExpr(
        "_metadata.file_path AS source_file"
    )


def write_extract(df: DataFrame, path: str) -> None:
    """Write `df` to a new folder of CSV files in a format that round-trips losslessly."""
    df.selectExpr(
        *(f"try_cast({name} AS string) AS {name}" for name in df.columns)
    ).write.csv(
        path,
        header=True,
        escape='"',
        nullValue="",
        emptyValue='""',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
