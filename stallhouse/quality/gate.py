"""A strict alternative to quarantining: publish the star schema only if all constraints pass."""

from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse.model import rules
from stallhouse.model.catalog import Model
from stallhouse.operators.joins import union_all
from stallhouse.operators.keys import key_not_null_sql
from stallhouse.plans import build
from stallhouse.sources.schemas import Tables
from stallhouse.storage.audit import LoadError, logged_run
from stallhouse.storage.warehouse import Warehouse

REPORTS_TABLE = "audit_constraint_reports"

# Required columns other than the natural keys.
_EXTRA_REQUIRED_COLUMNS = {"stg_orders": ("order_status",)}


def _count_violations(df: DataFrame, table_name: str) -> DataFrame:
    """Count a staging table's violations in one pass, returning one row per constraint."""
    key_cols = rules.NATURAL_KEYS[table_name]
    required_cols = (*key_cols, *_EXTRA_REQUIRED_COLUMNS.get(table_name, ()))
    null_counts = {
        f"not_null:{name}": F.expr(f"count(*) - count({name})")
        for name in required_cols
    }
    counts = [count.alias(name) for name, count in null_counts.items()]
    if table_name not in rules.NON_UNIQUE_KEY_TABLES:
        duplicate_count = F.expr(
            f"if({key_not_null_sql(key_cols)} AND count(*) > 1, count(*), 0) AS unique"
        )
        df = df.groupBy(*key_cols).agg(*counts, duplicate_count)
        counts = [
            F.zeroifnull(F.sum(name)).alias(name) for name in (*null_counts, "unique")
        ]
    totals = df.agg(F.lit(table_name).alias("table_name"), *counts)
    return totals.unpivot("table_name", None, "constraint_name", "violating_rows")


def build_constraint_report(tables: Tables) -> DataFrame:
    """Count the staged rows violating each constraint; `can_publish` is true if there are none."""
    counts = union_all(
        _count_violations(tables[name], name) for name in rules.NATURAL_KEYS
    )
    # There is only one row per constraint, so the collected list stays small.
    report = counts.selectExpr(
        "collect_list(struct(*)) AS counts", "max(violating_rows) = 0 AS can_publish"
    )
    return report.selectExpr("inline(counts)", "can_publish")


def publish_if_valid(warehouse: Warehouse) -> DataFrame:
    """Build and publish all dimensions and facts, unless staged data violates a constraint.

    On a violation, existing tables are left unchanged and the run is logged as failed. The report
    is always persisted for audit and returned.
    """
    with suppress(LoadError), logged_run(warehouse, "constraint_gate") as run:
        with warehouse.commit() as commit:
            report = build_constraint_report(Model(commit))
            report = commit.append(REPORTS_TABLE, run.stamp(report, "checked_at"))
            can_publish = report.first().can_publish
            if can_publish:
                build.WAREHOUSE_CORE.run(commit)
                build.ADDITIONAL_FACTS.run(commit)
        if not can_publish:
            raise LoadError(
                "constraint", f"Staged rows break constraints; see {REPORTS_TABLE}"
            )
    return report.drop("run_id", "checked_at")
