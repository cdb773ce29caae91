"""Batch and streaming readers for Parquet source tables."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from stallhouse.sources.schemas import SOURCE_TABLES, get_schema_ddl

MICRO_BATCH_BYTES = 64 * 2**30

# By default, the file stream source ignores files more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"


class SourceFolder(Mapping[str, DataFrame]):
    """Map source table names to DataFrames read from `<table>.parquet` files or subfolders."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def stream(
        self, table: str, max_bytes_per_trigger: int = MICRO_BATCH_BYTES
    ) -> DataFrame:
        """Stream a table's files in micro-batches of about `max_bytes_per_trigger` bytes."""
        reader = self.spark.readStream.schema(get_schema_ddl(table)).options(
            maxBytesPerTrigger=max_bytes_per_trigger, maxFileAge=_MAX_FILE_AGE
        )
        # Use a glob pattern, because a streaming source's literal path cannot be a single file.
        pattern = f"{self.folder}/{{{table}}}.parquet"
        return reader.parquet(pattern)

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(get_schema_ddl(table)).parquet(self.path(table))

    def __contains__(self, table: object) -> bool:
        return table in SOURCE_TABLES

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCE_TABLES)

    def __len__(self) -> int:
        return len(SOURCE_TABLES)
