"""Queries for the dashboard's cards and charts, over a warehouse or Parquet source tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallhouse.functions.numbers import MONEY_TOTAL_TYPE, total
from stallhouse.model.catalog import open_marts, open_model
from stallhouse.operators.joins import union_all
from stallhouse.plans import build
from stallhouse.plans.raw_load import create_scratch_warehouse
from stallhouse.reporting.measures import PAGES, View
from stallhouse.sources.schemas import Tables
from stallhouse.storage.warehouse import Warehouse

SAVED_VIEWS = {
    "sales by geography": View(
        "sales", by=["customer_region", "customer_state"], drill=True
    ),
    "delivered orders over time": View(
        "delivery",
        by=["year", "month"],
        slicers={
            "delivery_performance_status": ["delivered_on_time", "delivered_late"]
        },
        drill=True,
    ),
    "sentiment by region": View(
        "satisfaction", by=["customer_region", "review_sentiment"]
    ),
    "seller segments by region": View(
        "sellers", by=["seller_scorecard_segment", "seller_region"], drill=True
    ),
}


def compute_headline_kpis(tables: Tables) -> DataFrame:
    """Return the KPI card values for all four pages in a single row."""
    kpis = union_all(View(page).table(tables) for page in PAGES).drop("avg_delay_days")
    return kpis.selectExpr(*(f"max({name}) AS {name}" for name in kpis.columns))


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return headline KPIs from the persisted marts, building them first if given source tables."""
    warehouse = Warehouse(spark, folder)
    if not warehouse.snapshot():
        warehouse = create_scratch_warehouse(spark, folder)
        build.build(warehouse, [build.MART_LAYER])
    return compute_headline_kpis(open_model(spark, warehouse.root))


def dashboard_slicers(
    spark: SparkSession, folder: str, views: Mapping[str, View] = SAVED_VIEWS
) -> DataFrame:
    """Compute each named view's measures using its slicers, grouping and drill-down settings."""
    tables = open_marts(spark, folder)
    return union_all(
        view.cells(tables).select(F.lit(name).alias("view"), "*")
        for name, view in views.items()
    )


def kpi_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, freight, order count and average order value per purchase month."""
    return View("sales", by=["year", "month", "month_name"]).table(
        open_model(spark, folder)
    )


def kpi_category_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly and year-to-date revenue per category, with MoM and YoY growth.

    Growth is null where the comparison month had no revenue. Undated sales are excluded.
    """
    category_col = "product_category_name_english"
    month_window = Window.partitionBy(category_col).orderBy(F.expr("year * 12 + month"))
    ytd_revenue = F.sum("total_revenue").over(
        Window.partitionBy(category_col, "year").orderBy("month")
    )

    def compute_growth(months: int) -> Column:
        prior_revenue = F.max("total_revenue").over(
            month_window.rangeBetween(-months, -months)
        )
        return F.try_divide(F.col("total_revenue").cast("double"), prior_revenue) - 1

    return (
        open_model(spark, folder)["mart_sales_performance"]
        .filter("year IS NOT NULL")
        .groupBy("year", "month", category_col)
        .agg(total("total_revenue").alias("total_revenue"))
        .withColumns(
            {
                "year_to_date_revenue": ytd_revenue.cast(MONEY_TOTAL_TYPE),
                "growth_on_last_month": compute_growth(1),
                "growth_on_last_year": compute_growth(12),
            }
        )
    )


def kpi_delivery_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return late and on-time rates and mean delivery time per customer region."""
    return View("delivery", by=["customer_region"]).table(open_model(spark, folder))


def kpi_satisfaction_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return review count, mean score and negative and positive rates per review month."""
    measures = [
        "total_reviews",
        "avg_review_score",
        "negative_review_rate",
        "positive_review_rate",
    ]
    view = View("satisfaction", by=["year", "month"], measures=measures)
    return view.table(open_model(spark, folder))


def kpi_delay_vs_review_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean delay and mean review score per customer region and sentiment."""
    measures = ["avg_delay_days", "avg_review_score", "total_reviews"]
    view = View(
        "satisfaction", by=["customer_region", "review_sentiment"], measures=measures
    )
    return view.table(open_model(spark, folder)).withColumnRenamed(
        "total_reviews", "review_count"
    )


def kpi_seller_revenue_vs_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and mean review score for each seller that has both."""
    sellers = open_model(spark, folder)["mart_seller_scorecard"]
    return sellers.filter(
        "total_revenue IS NOT NULL AND avg_review_score IS NOT NULL"
    ).select(
        "seller_id",
        "total_revenue",
        "avg_review_score",
        "review_count",
        "seller_scorecard_segment",
    )


def kpi_seller_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return seller count, revenue, mean score and mean late rate per scorecard segment."""
    return View("sellers", by=["seller_scorecard_segment"]).table(
        open_model(spark, folder)
    )
