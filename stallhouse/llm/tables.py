"""Table utilities shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallhouse.operators.joins import lookup_join
from stallhouse.session import materialize, settings
from stallhouse.storage.files import TemporaryFolder

MAX_BROADCAST_ROWS = 500_000

# For steps that write a table: their shuffle files are never reused, so delete them to free disk.
LOW_DISK_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "6m"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from `folder` and cap the session's Arrow batch size for long texts.

    Spark's default batch size uses hundreds of megabytes of off-heap memory per task. An explicitly
    configured size is not overridden.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, folder: TemporaryFolder | None = None) -> DataFrame:
    """Materialize `df` to shared storage and clean up its shuffle files."""
    with settings(df.sparkSession, LOW_DISK_WRITE_CONF):
        return materialize(df, folder)


def join_by_size(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a narrow, materialized table: broadcast up to `MAX_BROADCAST_ROWS`, else shuffle."""
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), key, how)
    return lookup_join(df, lookup_df, key, how=how)


def deduplicate_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return `key` and `columns` of the greatest row for each key, compared in column order.

    Rows with a null key are dropped. Keys are checked for duplicates first, to avoid shuffling a
    table that is already unique.
    """
    df = df.select(key, *columns).filter(F.col(key).isNotNull())
    if df.groupBy(key).agg(F.count("*").alias("_rows")).filter("_rows > 1").isEmpty():
        return df
    return (
        df.groupBy(key).agg(F.max(F.struct(*columns)).alias("row")).select(key, "row.*")
    )


def sanitize_text(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, so Python can decode it."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def prepare_corpus(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one `doc_id` and `text` row per document, for operators that compare documents.

    Null texts become empty strings. Rows with a null id are dropped, and rows that share an id are
    deduplicated, keeping the greatest text. Other columns are ignored, regardless of name, unless
    listed in `extra_columns`.
    """
    casts = {
        "doc_id": F.expr("bigint(doc_id)"),
        "text": F.expr("coalesce(string(text), '')"),
    }
    return deduplicate_by_key(documents, "doc_id", "text", *extra_columns).withColumns(
        casts
    )
