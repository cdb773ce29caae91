"""Staging: standardized text and derived columns. Invalid values are flagged, never deleted.

The `clean_` functions work row by row and pass extra columns through, so the same rules apply to
extracts, update feeds and streams.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallhouse.functions.dates import days_between
from stallhouse.functions.text import first_match, title_case, trim_or_default
from stallhouse.model import rules
from stallhouse.operators.joins import lookup_join

_ORDER_DATES = {
    "order_purchase_date": "order_purchase_timestamp",
    "order_approved_date": "order_approved_at",
    "order_delivered_carrier_date_only": "order_delivered_carrier_date",
    "order_delivered_customer_date_only": "order_delivered_customer_date",
    "order_estimated_delivery_date_only": "order_estimated_delivery_date",
}


def _clean_place(df: DataFrame, prefix: str) -> DataFrame:
    city, state = f"{prefix}_city", f"{prefix}_state"
    return df.withColumns(
        {city: title_case(F.trim(city)), state: F.upper(F.trim(state))}
    )


def _region(state_column: str) -> Column:
    conditions = {
        region: f"{state_column} IN {states}"
        for region, states in rules.REGION_STATES.items()
    }
    return first_match(conditions | {rules.UNKNOWN_REGION: rules.OTHERWISE})


def clean_customers(customers: DataFrame) -> DataFrame:
    """Standardize city and state, and add the region."""
    cleaned = _clean_place(customers, "customer")
    return cleaned.withColumn("customer_region", _region("customer_state"))


def clean_sellers(sellers: DataFrame) -> DataFrame:
    """Standardize city and state, and add the region."""
    return _clean_place(sellers, "seller").withColumn(
        "seller_region", _region("seller_state")
    )


def clean_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Translate the category, and add the volume and the weight and size bands.

    The lookup uses the raw category, so a whitespace-padded one falls back to its trimmed name.
    A null length, height or width gives a volume of 0 but an unknown size band.
    """
    category = trim_or_default("product_category_name", F.lit("unknown"))
    english_category = trim_or_default("product_category_name_english", category)
    return (
        lookup_join(products, translation, "product_category_name")
        .withColumn(
            "volume", F.expr("product_length_cm * product_height_cm * product_width_cm")
        )
        .select(
            *(
                column
                for column in products.columns
                if not column.startswith("product_")
            ),
            "product_id",
            category.alias("product_category_name"),
            english_category.alias("product_category_name_english"),
            F.expr("product_name_lenght AS product_name_length"),
            F.expr("product_description_lenght AS product_description_length"),
            "product_photos_qty",
            "product_weight_g",
            "product_length_cm",
            "product_height_cm",
            "product_width_cm",
            F.zeroifnull("volume").alias("product_volume_cm3"),
            first_match(rules.WEIGHT_BANDS).alias("product_weight_band"),
            first_match(rules.SIZE_BANDS).alias("product_size_band"),
        )
    )


def with_delivery_outcome(orders: DataFrame) -> DataFrame:
    """Derive dates, durations and late-delivery status from the order timestamps."""
    delivered_at = "order_delivered_customer_date"
    return orders.withColumns(
        {
            **{
                name: F.expr(f"DATE({timestamp})")
                for name, timestamp in _ORDER_DATES.items()
            },
            "delivery_days": days_between("order_purchase_timestamp", delivered_at),
            "delay_days": days_between("order_estimated_delivery_date", delivered_at),
            "is_late_delivery": F.expr(
                f"({rules.DELIVERY_OUTCOMES['delivered_late']}) IS TRUE"
            ),
            "delivery_performance_status": first_match(rules.DELIVERY_OUTCOMES),
        }
    )


def with_clean_status(orders: DataFrame) -> DataFrame:
    """Standardize the order status."""
    return orders.withColumn("order_status", F.lower(F.trim("order_status")))


def clean_orders(orders: DataFrame) -> DataFrame:
    """Standardize the status and add the delivery outcome, which is independent of the status."""
    return with_delivery_outcome(with_clean_status(orders))


def clean_order_items(items: DataFrame) -> DataFrame:
    """Add revenue and total value, and flag amounts that are missing or negative."""
    return items.selectExpr(
        "*",
        "price AS item_revenue",
        "price + freight_value AS item_total_value",
        "(price >= 0) IS NOT TRUE AS has_invalid_price",
        "(freight_value >= 0) IS NOT TRUE AS has_invalid_freight",
    )


def clean_payments(payments: DataFrame) -> DataFrame:
    """Standardize the payment type and add the installment band."""
    return payments.withColumns(
        {
            "payment_type": F.lower(trim_or_default("payment_type", F.lit("unknown"))),
            "installment_band": first_match(rules.INSTALLMENT_BANDS),
        }
    )


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Add dates, sentiment, response time and a flag for non-blank comments."""
    return reviews.withColumns(
        {
            "review_creation_date_only": F.expr("DATE(review_creation_date)"),
            "review_answer_date_only": F.expr("DATE(review_answer_timestamp)"),
            "has_review_comment": F.expr(
                "(trim(review_comment_message) != '') IS TRUE"
            ),
            "review_sentiment": first_match(rules.SENTIMENTS),
            "review_response_days": days_between(
                "review_creation_date", "review_answer_timestamp"
            ),
        }
    )


def zip_locations(points: DataFrame) -> DataFrame:
    """Return one row per zip prefix, with mean coordinates and the min raw city and state."""

    def deterministic_mean(coordinate: str) -> Column:
        # Sum as decimals so that the result does not depend on partitioning.
        return F.expr(f"DOUBLE(avg(CAST({coordinate} AS DECIMAL(28, 20))))")

    locations = points.groupBy("geolocation_zip_code_prefix").agg(
        F.min("geolocation_city").alias("geolocation_city"),
        F.min("geolocation_state").alias("geolocation_state"),
        deterministic_mean("geolocation_lat").alias("avg_latitude"),
        deterministic_mean("geolocation_lng").alias("avg_longitude"),
        F.count("*").alias("raw_geolocation_records"),
    )
    return _clean_place(locations, "geolocation")
