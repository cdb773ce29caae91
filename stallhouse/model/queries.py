"""Query entry points for the model's tables, over a warehouse or a Parquet source folder."""

from pyspark.sql import DataFrame, SparkSession

from stallhouse.model import history
from stallhouse.model.catalog import open_model
from stallhouse.session import materialize


def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated customers with a standardized city and state, and their region."""
    return open_model(spark, folder)["stg_customers"]


def stg_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated sellers with a standardized city and state, and their region."""
    return open_model(spark, folder)["stg_sellers"]


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated products with an English category, volume, and weight and size bands."""
    return open_model(spark, folder)["stg_products"]


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated orders with a standardized status, dates and delivery metrics."""
    return open_model(spark, folder)["stg_orders"]


def stg_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return all order items with revenue, total value and flags for invalid amounts."""
    return open_model(spark, folder)["stg_order_items"]


def stg_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return all payments with a standardized type and an installment band."""
    return open_model(spark, folder)["stg_payments"]


def stg_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return all reviews with their dates, sentiment, comment flag and response time."""
    return open_model(spark, folder)["stg_reviews"]


def stg_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per zip prefix with its mean coordinates, city and state."""
    return open_model(spark, folder)["stg_geolocation"]


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date dimension, covering every date in orders, items and reviews."""
    return open_model(spark, folder)["dim_date"]


def dim_order_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order status with a description and a surrogate key."""
    return open_model(spark, folder)["dim_order_status"]


def dim_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return each combination of payment type and installment band with a surrogate key."""
    return open_model(spark, folder)["dim_payment_type"]


def mart_sales_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid sales by purchase month, customer state and product category."""
    return open_model(spark, folder)["mart_sales_performance"]


def mart_delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return delivery performance by purchase month, customer state and delivery outcome."""
    return open_model(spark, folder)["mart_delivery_performance"]


def mart_customer_satisfaction(spark: SparkSession, folder: str) -> DataFrame:
    """Return review scores and delivery times by review month, customer state and sentiment."""
    return open_model(spark, folder)["mart_customer_satisfaction"]


def mart_seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each seller's sales, delivery and review metrics, with revenue rank and segment."""
    return open_model(spark, folder)["mart_seller_scorecard"]


def scd2_seller_segment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD2 history of seller performance segments, backfilled from monthly sales."""
    return open_model(spark, folder)["seller_segment_history"]


def scd2_item_lookup_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item with its category, seller region and seller segment as of purchase date."""
    tables = open_model(spark, folder)
    # All three histories also depend on the items, so materialize them to avoid recomputation.
    items = tables["sold_items"].select(
        *history.ITEM_COLUMNS, "price", "is_late_delivery"
    )
    tables.reuse("sold_items", materialize(items))
    return history.get_items_as_of_purchase(tables)


def sales_by_historic_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly revenue by product category at the time of sale and current category."""
    return history.revenue_by_historic_category(open_model(spark, folder))
