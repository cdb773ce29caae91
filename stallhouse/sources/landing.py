"""Validate and parse the CSV records in `landing_records`, which holds one record per row.

Spark's CSV parser tolerates stray quotes and parses "1,5" as 15, so it cannot identify the records
to reject. These expressions apply strict validation instead, without a shuffle or Python UDFs.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallhouse.functions.csv import (
    TYPE_PATTERNS,
    unquote_field,
    is_well_formed,
    split_fields,
)
from stallhouse.operators.joins import union_all
from stallhouse.sources.schemas import RAW_TABLES

# Lineage columns identify a record's origin and are retained on loaded rows.
LINEAGE_COLUMNS = ("record_id", "batch_date", "source_file", "record_no")
IS_DATA_RECORD = "record_no != 1"

# The key of a landing file, and the per-record hash that is aggregated into its content hash.
FILE_KEY = ("batch_date", "source_file", "target_table")
RECORD_HASH = "xxhash64(record_no, record_text)"


def _parse_field_sql(field: str, data_type: str) -> str:
    """Build SQL that parses a well-formed field, yielding null if it is empty or the cast fails."""
    if data_type == "string":
        return unquote_field(field)
    return f"""try_cast(nullif(btrim({field}, '"'), '') AS {data_type})"""


def _column_types() -> Column:
    """Return an array of the target table's column types, or null for an unknown table."""
    when_clauses = [
        f"WHEN '{table}' THEN array({', '.join(map(repr, columns.values()))})"
        for table, columns in RAW_TABLES.items()
    ]
    return F.expr(f"CASE target_table {' '.join(when_clauses)} END")


def _has_invalid_value() -> Column:
    data_types = {
        data_type for columns in RAW_TABLES.values() for data_type in columns.values()
    } - {"string"}
    when_clauses = [
        f"""WHEN '{data_type}' THEN field RLIKE r'\\A"?{TYPE_PATTERNS[data_type.partition("(")[0]]}"?\\z'
            AND {_parse_field_sql("field", data_type)} IS NOT NULL"""
        for data_type in sorted(data_types)
    ]
    is_valid_sql = (
        f"field = '' OR CASE kind WHEN 'string' THEN true {' '.join(when_clauses)} END"
    )
    return F.expr(
        f"array_contains(zip_with(fields, _types, (field, kind) -> {is_valid_sql}), false)"
    )


def validate(records: DataFrame) -> DataFrame:
    """Add `fields` and `reject_reason` columns. The reason is null for valid records and headers.

    Otherwise it is the first that applies of `unknown_table`, `malformed` (an unclosed or misplaced
    quote, an unquoted line break or a wrong field count) and `bad_value`.
    """
    well_formed_sql = is_well_formed("record_text", "fields", "size(_types)")
    reject_reason = (
        F.when(F.expr(f"NOT {IS_DATA_RECORD}"), None)
        .when(F.isnull("_types"), "unknown_table")
        .when(F.expr(f"NOT {well_formed_sql}"), "malformed")
        .when(_has_invalid_value(), "bad_value")
    )
    # Use a generator so each record is split only once. The optimizer would inline a plain column
    # into downstream filters and re-evaluate it.
    fields_and_types = F.struct(
        split_fields("record_text").alias("fields"), _column_types().alias("_types")
    )
    fields_df = records.select("*", F.inline(F.array(fields_and_types)))
    return fields_df.withColumn("reject_reason", reject_reason).drop("_types")


def reject_null_keys(
    validated_df: DataFrame, keys_by_table: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Set `reject_reason` to `null_key` for otherwise valid records with any null key column."""
    has_null_key_sql = " OR ".join(
        f"target_table = '{table}' AND get(fields, {list(RAW_TABLES[table]).index(column)}) = ''"
        for table, key_columns in keys_by_table.items()
        for column in key_columns
    )
    null_key_reason = F.when(
        F.expr(f"{IS_DATA_RECORD} AND ({has_null_key_sql})"), "null_key"
    )
    return validated_df.withColumn(
        "reject_reason", F.coalesce("reject_reason", null_key_reason)
    )


def parse_accepted_records(validated_df: DataFrame, table: str) -> DataFrame:
    """Parse one raw table's accepted records into its schema, with lineage columns appended."""
    column_exprs = [
        f"{_parse_field_sql(f'get(fields, {index})', data_type)} AS {name}"
        for index, (name, data_type) in enumerate(RAW_TABLES[table].items())
    ]
    accepted_df = validated_df.filter(
        f"target_table = '{table}' AND {IS_DATA_RECORD} AND reject_reason IS NULL"
    )
    return accepted_df.selectExpr(*column_exprs, *LINEAGE_COLUMNS)


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return rejected records with their raw text, source file, position and reject reason."""
    return validated_df.filter("reject_reason IS NOT NULL").drop("fields")


def count_records_per_file(records: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the read, loaded and rejected counts and the `content_hash` of each landing file."""
    record_hashes_df = records.selectExpr(
        *FILE_KEY, f"{IS_DATA_RECORD} AS is_data", f"{RECORD_HASH} AS record_hash"
    )
    rejected_keys_df = rejected_df.selectExpr(*FILE_KEY, "record_no AS rejected_no")
    return (
        union_all([record_hashes_df, rejected_keys_df])
        .groupBy(*FILE_KEY)
        .agg(
            F.count_if("is_data").alias("rows_read"),
            (F.count_if("is_data") - F.count("rejected_no")).alias("rows_loaded"),
            F.count("rejected_no").alias("rows_rejected"),
            F.min("rejected_no").alias("first_rejected_record_no"),
            F.bit_xor("record_hash").alias("content_hash"),
        )
    )


def delivery_dates(records: DataFrame) -> list[date]:
    """Return the distinct batch dates in ascending order."""
    return sorted(
        row.batch_date for row in records.select("batch_date").distinct().collect()
    )


def filter_by_batch_date(records: DataFrame, batch_date: date) -> DataFrame:
    """Return the records for a single batch date."""
    return records.filter(f"batch_date = DATE '{batch_date.isoformat()}'")
