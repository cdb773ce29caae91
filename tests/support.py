"""Helpers for building small tables and comparing results."""

import io
import json
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from tempfile import TemporaryDirectory
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from stallhouse.model.catalog import Model
from stallhouse.plain_sql import load_statements
from stallhouse.plans.raw_load import link_raw_layer
from stallhouse.session import build_session
from stallhouse.sources.schemas import SOURCE_TABLES
from stallhouse.storage.warehouse import Commit, Warehouse

# Each row is a mapping by column name, or a tuple of values for the table's leading columns.
Rows = Iterable[Mapping | tuple]

_JVM_OPTIONS = "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"

# Simulates a large table with a few megabytes of data, in a session not tuned for skew.
SMALL_PARTITIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "64",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(23,20)": pa.decimal128(23, 20),
}


def start_session(folder: Path) -> SparkSession:
    """Start a local Spark session that stores files in `folder` and uses a time zone with DST."""
    spark = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.warehouse.dir": str(folder / "catalog"),
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def get_data_folder(name: str) -> str:
    """Return the path of a shared test dataset, such as `sf0.01`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def _cast_value(value, data_type: str):
    if value is None or data_type in ("string", "int", "bigint"):
        return value
    if data_type.startswith("decimal"):
        return Decimal(str(value))
    return (date if data_type == "date" else datetime).fromisoformat(str(value))


def create_source_table(name: str, rows: Rows) -> pa.Table:
    """Create an Arrow source table. Omitted columns are null; dates may be ISO strings."""
    schema = SOURCE_TABLES[name]
    rows = [row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows]
    assert all(row.keys() <= schema.keys() for row in rows)
    return pa.table(
        {
            column: pa.array(
                [_cast_value(row.get(column), data_type) for row in rows],
                _ARROW_TYPES[data_type],
            )
            for column, data_type in schema.items()
        }
    )


def from_arrow(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert an Arrow table to a DataFrame, keeping naive timestamps as TIMESTAMP_NTZ."""
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def create_source_df(spark: SparkSession, name: str, rows: Rows) -> DataFrame:
    return from_arrow(spark, create_source_table(name, rows))


def write_sources(folder: Path, **tables: Rows) -> str:
    """Write all source tables to `folder` as Parquet. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SOURCE_TABLES:
        pq.write_table(
            create_source_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def build_model(spark: SparkSession, **tables: Rows) -> Model:
    """Build a model from the given source rows. Omitted tables are empty."""
    return Model(
        {
            name: create_source_df(spark, name, tables.get(name, []))
            for name in SOURCE_TABLES
        }
    )


def load_raw(warehouse: Warehouse, folder: Path, **tables: Rows) -> None:
    """Write the given source rows and link them as the warehouse's raw layer."""
    link_raw_layer(warehouse, write_sources(folder, **tables))


def build_landing_records(day: str, **lines_by_table: Iterable[str]) -> list[tuple]:
    """Build `landing_records` rows for one CSV file per table: a header, then the given lines."""
    first_id = date.fromisoformat(day).toordinal() * 1000
    records = [
        (day, table, f"{day}/{table}.csv", line_number, line)
        for table, lines in lines_by_table.items()
        for line_number, line in enumerate(["header", *lines], start=1)
    ]
    return [(first_id + offset, *record) for offset, record in enumerate(records)]


def run_reference_query(name: str, folder: str) -> pa.Table:
    """Run the library's reference SQL for the named query over a folder of source tables."""
    return run_duckdb_sql(load_statements()[name], folder)


def run_duckdb_sql(statement: str, folder: str) -> pa.Table:
    """Run a statement in DuckDB over a folder of source tables."""
    with duckdb.connect() as connection:
        for name in SOURCE_TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def _sort_rows(table: DataFrame | pa.Table) -> pa.Table:
    """Sort rows by all columns, nulls first, using floating-point columns as the last sort keys."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    keys = [
        key
        for field in fields
        for key in (table[field.name].is_valid(), table[field.name])
    ]
    names = [str(index) for index in range(len(keys))]
    indices = pc.sort_indices(
        pa.table(keys, names), [(name, "ascending") for name in names]
    )
    return table.take(indices)


def collect_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    sorted_table = _sort_rows(table.select(columns or table.column_names))
    return list(zip(*(column.to_pylist() for column in sorted_table)))


def collect_values(table: DataFrame | pa.Table, column: str) -> list:
    return [value for (value,) in collect_rows(table, column)]


def collect_by_key(table: DataFrame | pa.Table, key: str, *columns: str) -> dict:
    """Map each key to its column value, or to a tuple for multiple columns. Keys must be unique."""
    rows = collect_rows(table, key, *columns)
    values_by_key = {row[0]: row[1:] if len(columns) > 1 else row[1] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order, with a small tolerance for floats."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
        for row_index, (left, right) in enumerate(pairs):
            are_doubles = isinstance(left, float) and isinstance(right, float)
            is_equal = (
                math.isclose(left, right, abs_tol=1e-9)
                if are_doubles
                else left == right
            )
            assert is_equal, (name, left, right, actual.slice(row_index, 1).to_pylist())


def check_and_drop_generated_columns(actual: pa.Table, expected: pa.Table) -> pa.Table:
    """Drop generated columns after checking for unique run IDs and unique, positive surrogate keys."""
    for name in (
        set(actual.column_names) - set(expected.column_names) - {"error_message"}
    ):
        values = actual[name].to_pylist()
        assert (
            name == "run_id"
            or name.endswith("_sk")
            and all(value > 0 for value in values)
        ), name
        assert len(set(values)) == len(values), name
    return actual.select(
        [name for name in actual.column_names if name in expected.column_names]
    )


def assert_matches_sql(
    actual: DataFrame | pa.Table, statement: str, folder: str
) -> None:
    """Assert that rows match a SQL statement's result over `folder`, except generated columns."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = run_duckdb_sql(statement, folder)
    assert_same_rows(check_and_drop_generated_columns(actual, expected), expected)


def get_initial_plan(df: DataFrame) -> str:
    """Return the query's initial physical plan without executing it."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue().partition("\n\n")[2]


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


@contextmanager
def shuffles(
    spark: SparkSession, metric: str = "recordsWritten"
) -> Iterator[list[int]]:
    """Capture a write metric for each shuffle. The yielded list is populated only on exit."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    metric_values = []
    log_options = {
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    conf = SparkConf().setAll(log_options.items())._jconf
    with TemporaryDirectory() as folder:
        log_uri = jvm.java.net.URI(Path(folder).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf, sc.hadoopConfiguration()
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metric_values
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(folder, "events").read_bytes().splitlines())
    stages = (
        e["Stage Info"] for e in events if e["Event"] == "SparkListenerStageCompleted"
    )
    accumulators = (acc for stage in stages for acc in stage["Accumulables"])
    metric_values.extend(
        acc["Value"]
        for acc in accumulators
        if acc["Name"].endswith(f"shuffle.write.{metric}")
    )


@contextmanager
def stopped_while_writing(table: str) -> Iterator[None]:
    """Inject a failure after the files of `table` are written, and assert that the block raises."""
    original_write = Commit._write

    def write_then_fail(commit, name, *args):
        folder = original_write(commit, name, *args)
        if name == table:
            raise OSError("Stopped on purpose")
        return folder

    expect_failure = pytest.raises(Exception, match="on purpose")
    with patch.object(Commit, "_write", write_then_fail), expect_failure:
        yield
