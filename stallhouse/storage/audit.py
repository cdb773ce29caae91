"""Audit log of job runs, recording each run's timing, status and row counts.

Events are small JSON files written outside any commit and without running a Spark job, so a
failure is logged even if the run persists nothing else.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse.functions.dates import timestamp_literal
from stallhouse.operators.keys import get_latest_rows
from stallhouse.storage.warehouse import Warehouse

RUN_EVENTS_TABLE = "run_events"

_EVENT_SCHEMA = (
    "run_id string, job_name string, batch_date date, status string, started_at timestamp_ntz, "
    "finished_at timestamp_ntz, rows_read bigint, rows_loaded bigint, rows_rejected bigint, "
    "failure_kind string, error_message string"
)


class LoadError(Exception):
    """Raised when input is rejected. `kind` is a short error code logged as `failure_kind`."""

    def __init__(self, kind: str, message: str):
        super().__init__(message)
        self.kind = kind


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass
class JobRun:
    """Metadata for a single job run. Load jobs populate the row counts."""

    job_name: str
    batch_date: date | None = None
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    status: str = "RUNNING"
    started_at: datetime = field(default_factory=_utc_now)
    finished_at: datetime | None = None
    rows_read: int = 0
    rows_loaded: int = 0
    rows_rejected: int = 0
    failure_kind: str | None = None
    error_message: str | None = None

    def stamp(self, rows: DataFrame, timestamp_col: str) -> DataFrame:
        """Add audit columns: this run's `run_id` and the current UTC time as `timestamp_col`."""
        now = timestamp_literal(_utc_now())
        return rows.withColumns({"run_id": F.lit(self.run_id), timestamp_col: now})


def _folder(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/audit/{RUN_EVENTS_TABLE}"


def _log(warehouse: Warehouse, run: JobRun) -> None:
    event_json = json.dumps(asdict(run), default=lambda value: value.isoformat())
    warehouse.files.create(
        f"{_folder(warehouse)}/{run.run_id}-{run.status}.json", event_json
    )


@contextmanager
def logged_run(
    warehouse: Warehouse, job_name: str, batch_date: date | None = None
) -> Iterator[JobRun]:
    """Log a run as RUNNING on entry and SUCCESS on exit. On error, log FAILED and re-raise."""
    run = JobRun(job_name, batch_date)
    _log(warehouse, run)
    try:
        yield run
        run.status = "SUCCESS"
    except BaseException as error:
        run.status = "FAILED"
        run.rows_loaded = 0
        run.failure_kind = (
            error.kind if isinstance(error, LoadError) else type(error).__name__
        )
        run.error_message = str(error) or type(error).__name__
        raise
    finally:
        run.finished_at = _utc_now()
        _log(warehouse, run)


def run_events(warehouse: Warehouse) -> DataFrame:
    """Return the status events of all runs. Timestamps are in UTC."""
    paths = [_folder(warehouse)] if warehouse.files.exists(_folder(warehouse)) else []
    return warehouse.spark.read.schema(_EVENT_SCHEMA).json(paths)


def read_run_log(warehouse: Warehouse) -> DataFrame:
    """Return the latest event for each run."""
    events_df = run_events(warehouse)
    return get_latest_rows(events_df, ["run_id"], ["finished_at"]).select(
        *events_df.columns
    )
