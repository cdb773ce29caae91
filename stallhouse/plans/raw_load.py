"""Overwrite the raw layer from full extracts, without cleansing and with an audit trail."""

import fnmatch
import re
from collections.abc import Mapping, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallhouse.operators.joins import union_all
from stallhouse.session import run_in_parallel, scratch_folder
from stallhouse.sources.extracts import MANIFEST, list_extract_files, read_extract
from stallhouse.sources.parquet import SourceFolder
from stallhouse.sources.schemas import RAW_TABLES
from stallhouse.storage.audit import LoadError, JobRun, logged_run
from stallhouse.storage.files import HadoopFileSystem
from stallhouse.storage.warehouse import Commit, Warehouse

FILE_LOG_TABLE = "audit_file_loads"

# Matches the line of a Spark error that indicates bad data rather than a cluster failure.
_PARSE_ERROR_PATTERN = re.compile(
    r"\[(?:USER_RAISED_EXCEPTION|MALFORMED_RECORD_IN_PARSING)[\w.]*\] (.*)"
)


def log_files(commit: Commit, run: JobRun, files_df: DataFrame) -> DataFrame:
    """Append and return one audit row per file, and set the total row counts on `run`."""
    audit_df = commit.append(FILE_LOG_TABLE, run.stamp(files_df, "loaded_at"))
    totals = [
        F.zeroifnull(F.sum(column))
        for column in ("rows_read", "rows_loaded", "rows_rejected")
    ]
    run.rows_read, run.rows_loaded, run.rows_rejected = audit_df.agg(*totals).first()
    return audit_df


def _count_rows_per_file(commit: Commit, paths: Mapping[str, str]) -> DataFrame:
    """Return one audit row with row counts per file, including header-only files."""
    row_sources_df = union_all(
        df.selectExpr("source_file", f"'{table}' AS target_table", f"{count} AS count")
        for table, path in paths.items()
        for df, count in (
            (commit[table], 1),
            (list_extract_files(commit.spark, path), 0),
        )
    )
    file_counts_df = row_sources_df.groupBy("source_file", "target_table").agg(
        F.sum("count").alias("count")
    )
    return file_counts_df.selectExpr(
        "DATE(NULL) AS batch_date",
        "source_file",
        "target_table",
        "count AS rows_read",
        "count AS rows_loaded",
        "0L AS rows_rejected",
        "BIGINT(NULL) AS first_rejected_record_no",
    )


def _find_single_match(file_names: Sequence[str], pattern: str) -> str:
    matches = fnmatch.filter(file_names, pattern)
    if not matches:
        raise LoadError("missing_file", f"No extract is named like {pattern}")
    if len(matches) > 1:
        raise LoadError(
            "ambiguous_file", f"{' and '.join(matches)} are all named like {pattern}"
        )
    return matches[0]


def _load_extract(commit: Commit, table: str, path: str) -> None:
    try:
        commit.replace(table, read_extract(commit.spark, path, table))
    except (PySparkException, Py4JJavaError) as error:
        error_match = _PARSE_ERROR_PATTERN.search(str(error))
        if error_match is None:
            raise
        raise LoadError(
            "bad_record", f"Cannot load {path}. {error_match[1]}"
        ) from error


def replace_raw_layer(
    warehouse: Warehouse, run: JobRun, source_folder: str, manifest: Mapping[str, str]
) -> None:
    """Load all nine extracts as part of `run`, and commit them only if all are valid."""
    file_names = HadoopFileSystem(warehouse.spark, source_folder).names(source_folder)
    paths = {
        table: f"{source_folder}/{_find_single_match(file_names, manifest[table])}"
        for table in RAW_TABLES
    }
    with warehouse.commit() as commit:
        run_in_parallel(
            commit.spark,
            [partial(_load_extract, commit, *extract) for extract in paths.items()],
        )
        audit_df = log_files(commit, run, _count_rows_per_file(commit, paths))
        missing_tables = (
            paths.keys() - audit_df.agg(F.collect_set("target_table")).first()[0]
        )
        if missing_tables:
            raise LoadError(
                "missing_file",
                f"Not even a header for {', '.join(sorted(missing_tables))}",
            )


def load_raw_csv(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str,
    manifest: Mapping[str, str] = MANIFEST,
) -> JobRun:
    """Reload the raw tables from the extracts in `source_folder` that are listed in `manifest`.

    A missing file or invalid value logs and raises an error, leaving existing raw tables unchanged.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    with logged_run(warehouse, "load_raw_csv") as run:
        replace_raw_layer(warehouse, run, source_folder, manifest)
    return run


def link_raw_layer(warehouse: Warehouse, source_folder: str) -> None:
    """Register a folder of Parquet source tables as the raw layer without copying the data."""
    sources = SourceFolder(warehouse.spark, source_folder)
    with warehouse.commit() as commit:
        for table, columns in RAW_TABLES.items():
            commit.link(table, sources.path(table), columns)


def create_scratch_warehouse(
    spark: SparkSession, source_folder: str | None = None
) -> Warehouse:
    """Create an application-scoped temporary warehouse, empty or linked to Parquet source tables."""
    warehouse = Warehouse(spark, scratch_folder(spark).path)
    if source_folder is not None:
        link_raw_layer(warehouse, source_folder)
    return warehouse
