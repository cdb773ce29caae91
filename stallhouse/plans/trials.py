"""Sandboxed runs of the load plans against a folder of Parquet source tables.

Each run executes the real job in a scratch warehouse under `spark.checkpoint.dir` and returns the
job's output. The source folder is never modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallhouse.model import rules
from stallhouse.model.facts import DELIVERY_FIELDS, PARTITION_COLUMN
from stallhouse.model.star import DIMENSIONS, FACTS
from stallhouse.operators.joins import lookup_join, union_all
from stallhouse.plans import (
    build,
    catch_up,
    deliveries,
    history,
    sales_refresh,
    summaries,
    upserts,
)
from stallhouse.plans.raw_load import FILE_LOG_TABLE, create_scratch_warehouse
from stallhouse.plans.star_load import store_star
from stallhouse.plans.surrogate_keys import CUSTOMER_KEYS_TABLE, assign_customer_keys
from stallhouse.sources.landing import LINEAGE_COLUMNS
from stallhouse.sources.parquet import SourceFolder
from stallhouse.sources.schemas import RAW_TABLES
from stallhouse.storage.audit import read_run_log
from stallhouse.storage.warehouse import Snapshot, Warehouse

PRODUCT_VERSION_COLUMNS = (
    "product_sk",
    "product_id",
    *rules.PRODUCT_SCD2_COLUMNS,
    "valid_from",
    "valid_to",
    "is_current",
    "record_hash",
)


def _read_landing_records(spark: SparkSession, folder: str) -> DataFrame:
    return SourceFolder(spark, folder)["landing_records"]


def build_scratch_warehouse(
    spark: SparkSession, folder: str, *star_tables: str
) -> Warehouse:
    """Create a scratch warehouse from the folder and load the given dimensions and facts."""
    warehouse = create_scratch_warehouse(spark, folder)
    with warehouse.commit() as commit:
        store_star(commit, star_tables, verify=False)
    return warehouse


def _build_dimension(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return (
        build_scratch_warehouse(spark, folder, name)
        .table(name)
        .drop("is_initial", "created_at")
    )


def _build_fact_with_natural_keys(
    spark: SparkSession, folder: str, name: str
) -> DataFrame:
    """Load a fact and return it with each foreign key replaced by the dimension's natural key."""
    snapshot = build_scratch_warehouse(spark, folder, name).snapshot()
    fact_df = snapshot[name].drop("created_at", PARTITION_COLUMN)
    output_columns = {column: (column,) for column in fact_df.columns}
    for dimension in FACTS[name].dimensions:
        surrogate_key = DIMENSIONS[dimension].surrogate_key
        natural_key = DIMENSIONS[dimension].natural_key
        fact_df = lookup_join(
            fact_df,
            snapshot[dimension].select(surrogate_key, *natural_key),
            surrogate_key,
        )
        output_columns[surrogate_key] = natural_key
    return fact_df.select(
        *(column for columns in output_columns.values() for column in columns)
    )


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Load the customer dimension: one row per ID, quarantining null and conflicting IDs."""
    return _build_dimension(spark, folder, "dim_customer")


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Load the product dimension with each product's initial SCD2 version."""
    return _build_dimension(spark, folder, "dim_product")


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Load the seller dimension with each seller's performance segment and initial SCD2 version."""
    return _build_dimension(spark, folder, "dim_seller")


def fact_order_item(spark: SparkSession, folder: str) -> DataFrame:
    """Load the item fact: dates, dimensions, amounts and delivery outcome of every item."""
    return _build_fact_with_natural_keys(spark, folder, "fact_order_item")


def fact_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Load the payment fact: purchase date, customer, status and type of every payment."""
    return _build_fact_with_natural_keys(spark, folder, "fact_payment")


def fact_review(spark: SparkSession, folder: str) -> DataFrame:
    """Load the review fact: dates, customer, status and sentiment of every review row."""
    return _build_fact_with_natural_keys(spark, folder, "fact_review")


def fact_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivery fact: milestones, lateness and item totals of every order."""
    return _build_fact_with_natural_keys(spark, folder, "fact_delivery")


def build_staging_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Build the eight staging tables and return their row and null counts."""
    warehouse = create_scratch_warehouse(spark, folder)
    build.build(warehouse, [build.STAGING_LAYER])
    return summaries.summarize_staging_tables(warehouse.snapshot())


def build_warehouse_core(spark: SparkSession, folder: str) -> DataFrame:
    """Build and verify the dimensions and item fact; return loaded and quarantined row counts."""
    warehouse = create_scratch_warehouse(spark, folder)
    build.build(warehouse, [build.WAREHOUSE_CORE])
    return summaries.summarize_star_tables(
        warehouse.snapshot(), build.WAREHOUSE_CORE.tables
    )


def build_additional_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Build and verify the payment, review and delivery facts; return their control totals."""
    warehouse = build_scratch_warehouse(
        spark, folder, *FACTS["fact_payment"].dimensions
    )
    build.build(warehouse, [build.ADDITIONAL_FACTS])
    return summaries.summarize_star_tables(
        warehouse.snapshot(),
        build.ADDITIONAL_FACTS.tables,
        "count(DISTINCT order_id) AS order_count",
        "count(DISTINCT customer_sk) AS customer_count",
    )


def build_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the four marts from the stored star schema and return their control totals."""
    warehouse = build_scratch_warehouse(
        spark, folder, "fact_order_item", "fact_review", "fact_delivery"
    )
    build.build(warehouse, [build.MART_LAYER])
    return summaries.summarize_mart_tables(warehouse.snapshot())


def mart_olap_sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sales cube over year, customer region and product category."""
    warehouse = create_scratch_warehouse(spark, folder)
    build.build(warehouse, [build.SALES_CUBE])
    return warehouse.table("mart_olap_sales_cube")


def csv_load_with_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Load landing records, quarantining invalid ones; return each one's lineage and reject reason."""
    warehouse = create_scratch_warehouse(spark)
    deliveries.load_with_rejects(warehouse, _read_landing_records(spark, folder))
    snapshot = warehouse.snapshot()
    loaded_dfs = [
        snapshot[name].select(*LINEAGE_COLUMNS, F.lit(name).alias("target_table"))
        for name in RAW_TABLES
    ]
    return union_all([snapshot[deliveries.QUARANTINE_TABLE], *loaded_dfs]).select(
        "record_id",
        "batch_date",
        "target_table",
        "source_file",
        "record_no",
        "reject_reason",
    )


def file_load_log(spark: SparkSession, folder: str) -> DataFrame:
    """Load landing records and return each file's audit row with loaded and rejected counts."""
    warehouse = create_scratch_warehouse(spark)
    deliveries.load_with_rejects(warehouse, _read_landing_records(spark, folder))
    return warehouse.table(FILE_LOG_TABLE).drop("content_hash", "run_id", "loaded_at")


def etl_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Load each batch atomically and return the log of successful and failed runs."""
    warehouse = create_scratch_warehouse(spark)
    deliveries.load_strictly(warehouse, _read_landing_records(spark, folder))
    return read_run_log(warehouse).select(
        "run_id",
        "batch_date",
        "status",
        "failure_kind",
        "rows_read",
        "rows_loaded",
        "error_message",
    )


def orders_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert batches of new and re-sent orders into the cleaned orders table and return it."""
    warehouse = create_scratch_warehouse(spark, folder)
    upserts.upsert_orders(warehouse, _read_landing_records(spark, folder))
    return warehouse.table(upserts.CURRENT_ORDERS_TABLE).selectExpr(
        *RAW_TABLES["raw_orders"], *DELIVERY_FIELDS, "batch_date AS last_batch_date"
    )


def mart_sales_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sales mart, overwrite the months affected by incoming batches and return it."""
    warehouse = create_scratch_warehouse(spark, folder)
    sales_refresh.refresh_sales_mart(warehouse, _read_landing_records(spark, folder))
    return warehouse.table(sales_refresh.SALES_MART)


def build_incremental_load_snapshots(
    spark: SparkSession, folder: str
) -> tuple[Snapshot, Snapshot]:
    """Build a scratch warehouse and return its snapshots before and after the incremental load."""
    warehouse = create_scratch_warehouse(spark, folder)
    build.build(warehouse)
    initial_snapshot = warehouse.snapshot()
    catch_up.run_incremental_load(warehouse, _read_landing_records(spark, folder))
    return initial_snapshot, warehouse.snapshot()


def warehouse_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse, load all batches incrementally and return before and after row counts."""
    return summaries.compare_layers(*build_incremental_load_snapshots(spark, folder))


def scd2_seller_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the seller dimension after each batch and return its full SCD2 history."""
    warehouse = build_scratch_warehouse(spark, folder, "dim_seller")
    catch_up.reload_sellers(warehouse, _read_landing_records(spark, folder))
    version_cols = ("valid_from", "valid_to", "is_current", "record_hash")
    sellers_df = warehouse.table("dim_seller")
    return sellers_df.select(
        "seller_sk", "seller_id", *rules.SELLER_SCD2_COLUMNS, *version_cols
    )


def surrogate_keys_extend(spark: SparkSession, folder: str) -> DataFrame:
    """Assign surrogate keys to existing customers, then each batch's new ones; return the key map."""
    warehouse = create_scratch_warehouse(spark, folder)
    assign_customer_keys(warehouse, _read_landing_records(spark, folder))
    return warehouse.table(CUSTOMER_KEYS_TABLE)


def _build_dimension_history(
    spark: SparkSession, folder: str, feed: history.ChangeFeed
) -> DataFrame:
    warehouse = build_scratch_warehouse(spark, folder, feed.dimension)
    history.update_history(warehouse, feed, SourceFolder(spark, folder)[feed.name])
    return warehouse.table(feed.dimension)


def scd2_product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge catalogue updates into the product dimension and return its full SCD2 history."""
    return _build_dimension_history(spark, folder, history.PRODUCT_FEED).select(
        *PRODUCT_VERSION_COLUMNS
    )


def scd2_seller_region_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge location changes into the seller dimension and return the SCD2 region history."""
    return _build_dimension_history(spark, folder, history.SELLER_FEED).select(
        "seller_sk",
        "seller_id",
        "seller_region",
        "valid_from",
        "valid_to",
        "is_current",
    )


def scd2_snapshot_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge full catalogue snapshots in arrival order and return the full SCD2 history."""
    warehouse = build_scratch_warehouse(spark, folder, "dim_product")
    snapshots_df = SourceFolder(spark, folder)["product_snapshots"]
    snapshot_keys = (
        snapshots_df.select("received_date", "snapshot_date").distinct().collect()
    )
    for received_date, snapshot_date in sorted(snapshot_keys):
        snapshot_df = snapshots_df.filter(
            f"received_date = '{received_date}' AND snapshot_date = '{snapshot_date}'"
        )
        products_df = snapshot_df.select(*RAW_TABLES["raw_products"])
        history.merge_snapshot(
            warehouse, history.PRODUCT_FEED, products_df, snapshot_date
        )
    return warehouse.table("dim_product").select(*PRODUCT_VERSION_COLUMNS)


def scd1_product_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite SCD1 product attributes in place and return the products, flagged if changed."""
    warehouse = build_scratch_warehouse(spark, folder, "dim_product")
    corrected_df = history.correct_products(
        warehouse, SourceFolder(spark, folder)["product_updates"]
    )
    flags_df = corrected_df.selectExpr("product_sk", "true AS was_corrected")
    products_df = warehouse.table("dim_product").join(flags_df, "product_sk", "left")
    return products_df.selectExpr(
        "product_id",
        "product_category_name_english",
        *rules.PRODUCT_SCD1_COLUMNS,
        "valid_from",
        "record_hash",
        "was_corrected IS TRUE AS was_corrected",
    )
