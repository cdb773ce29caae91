"""Data quality queries over a folder containing a warehouse or Parquet source tables."""

from pyspark.sql import DataFrame, SparkSession

from stallhouse.model.catalog import open_marts, open_model
from stallhouse.quality import checks, findings


def check_staging_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize staging: row counts, invalid dates and amounts, and value distributions."""
    return checks.build_staging_report(open_model(spark, folder))


def check_warehouse_core(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the dimensions and item fact: row counts, grain, missing keys, negative amounts."""
    return checks.build_core_report(open_model(spark, folder))


def check_additional_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the payment, review and delivery facts with staging and count missing keys."""
    return checks.reconcile_facts(open_model(spark, folder))


def check_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile revenue between the item fact and its downstream marts."""
    return checks.reconcile_revenue(open_marts(spark, folder))


def dq_duplicate_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Find natural keys with exact or conflicting duplicates in staging."""
    return findings.find_duplicate_natural_keys(open_model(spark, folder))


def dq_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphan foreign keys in the facts, with the affected row count and the cause."""
    return findings.find_orphan_fact_keys(open_model(spark, folder))


def dq_order_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders with out-of-sequence milestones, such as a delivery before the purchase."""
    return findings.find_out_of_order_milestones(open_model(spark, folder))


def dq_payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose payments do not match the price and freight of their items."""
    return findings.find_payment_mismatches(open_model(spark, folder))


def dq_status_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose status and milestones conflict, such as delivered with no delivery date."""
    return findings.find_status_conflicts(open_model(spark, folder))


def dq_state_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers and sellers whose state and zip prefix conflict, with the likely state."""
    return findings.find_state_conflicts(open_model(spark, folder))


def dq_revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile reported revenue with summed source prices, with exact row counts and amounts."""
    return checks.build_revenue_bridge(open_model(spark, folder))
