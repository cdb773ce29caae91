"""Append CSV batches to the raw layer, either quarantining bad records or failing the batch."""

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stallhouse.operators.joins import semi_join, anti_join
from stallhouse.plans.raw_load import FILE_LOG_TABLE, log_files
from stallhouse.session import run_in_parallel, materialize
from stallhouse.sources import landing
from stallhouse.sources.schemas import RAW_TABLES
from stallhouse.storage.audit import LoadError, JobRun, logged_run
from stallhouse.storage.warehouse import Commit, Snapshot, Warehouse

QUARANTINE_TABLE = "quarantine_records"


def store_records(commit: Commit, run: JobRun, records: DataFrame) -> None:
    """Append each record to its raw table or the quarantine table, and log its source file."""
    validated_df = landing.validate(records)

    def append_accepted(table: str) -> None:
        commit.append(table, landing.parse_accepted_records(validated_df, table))

    def append_rejected() -> None:
        rejected_df = commit.append(
            QUARANTINE_TABLE, landing.get_rejected_records(validated_df)
        )
        log_files(commit, run, landing.count_records_per_file(records, rejected_df))

    append_tasks = [partial(append_accepted, table) for table in RAW_TABLES]
    run_in_parallel(commit.spark, [append_rejected, *append_tasks])


def _filter_unloaded_records(records: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Exclude records from files that are already logged with the same content hash."""
    if (
        FILE_LOG_TABLE not in snapshot
        or "content_hash" not in snapshot[FILE_LOG_TABLE].columns
    ):
        return records
    incoming_hashes_df = records.groupBy(*landing.FILE_KEY).agg(
        F.bit_xor(F.expr(landing.RECORD_HASH))
    )
    logged_hashes_df = (
        snapshot[FILE_LOG_TABLE]
        .groupBy(*landing.FILE_KEY)
        .agg(F.bit_xor("content_hash"))
    )
    return anti_join(
        records,
        materialize(incoming_hashes_df.intersect(logged_hashes_df)),
        *landing.FILE_KEY,
    )


def _require_new_files(records: DataFrame, snapshot: Snapshot) -> None:
    if FILE_LOG_TABLE in snapshot:
        changed_file = (
            semi_join(records, snapshot[FILE_LOG_TABLE], *landing.FILE_KEY)
            .select(*landing.FILE_KEY)
            .first()
        )
        if changed_file:
            message = f"{changed_file.source_file} of {changed_file.batch_date} was loaded with other content"
            raise LoadError(
                "changed_file", f"{message}; send the mended records in a new file"
            )


def load_with_rejects(warehouse: Warehouse, records: DataFrame) -> JobRun:
    """Load valid records and quarantine the rest.

    A previously loaded file is skipped. If its content has changed, the run fails, because
    appending it again would duplicate the rows accepted the first time.
    """
    with logged_run(
        warehouse, "load_with_rejects"
    ) as run, warehouse.commit() as commit:
        records = _filter_unloaded_records(records, commit)
        _require_new_files(records, commit)
        store_records(commit, run, records)
    return run


def _summarize_deliveries(records: DataFrame) -> list[Row]:
    """Return each batch's raw tables, reject count and first rejected record, in date order."""
    known_table = F.when(F.col("target_table").isin(*RAW_TABLES), F.col("target_table"))
    rejection_sql = "struct(source_file, record_no, reject_reason)"
    batches_df = (
        landing.validate(records)
        .groupBy("batch_date")
        .agg(
            F.collect_set(known_table).alias("tables"),
            F.count("reject_reason").alias("rejected"),
            F.expr(
                f"min(nvl2(reject_reason, {rejection_sql}, NULL)) AS first_rejected"
            ),
        )
    )
    return sorted(batches_df.collect(), key=lambda batch: batch.batch_date)


def _require_no_rejects(batch: Row) -> None:
    missing_tables = [table for table in RAW_TABLES if table not in batch.tables]
    if missing_tables:
        raise LoadError("missing_file", f"No file for {', '.join(missing_tables)}")
    if batch.rejected:
        source_file, record_no, reason = batch.first_rejected
        message = f"{batch.rejected} rejected, first record {record_no} of {source_file}: {reason}"
        raise LoadError("bad_record", message)


def load_strictly(warehouse: Warehouse, records: DataFrame) -> list[JobRun]:
    """Load each batch atomically in its own run.

    A batch with a missing file or a rejected record is logged as failed, and loading continues with
    the next one. Rerunning the job retries failed batches and skips files that are already loaded.
    """
    records = _filter_unloaded_records(records, warehouse.snapshot())
    runs = []
    for batch in _summarize_deliveries(records):
        batch_date = batch.batch_date
        with suppress(LoadError), logged_run(
            warehouse, "load_strictly", batch_date
        ) as run:
            runs.append(run)
            _require_no_rejects(batch)
            with warehouse.commit() as commit:
                batch_df = landing.filter_by_batch_date(records, batch_date)
                _require_new_files(batch_df, commit)
                store_records(commit, run, batch_df)
    return runs
