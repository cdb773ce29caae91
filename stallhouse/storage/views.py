"""Expose warehouse tables as Spark SQL views."""

from stallhouse.storage.audit import read_run_log
from stallhouse.storage.warehouse import Warehouse


def create_views(warehouse: Warehouse) -> None:
    """Register a temporary view named after each published table, and `audit_runs` for the run log.

    The views read one consistent snapshot of the warehouse until they are recreated.
    """
    for name, df in {
        **warehouse.snapshot(),
        "audit_runs": read_run_log(warehouse),
    }.items():
        df.createOrReplaceTempView(name)
