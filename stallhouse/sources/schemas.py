"""Explicit source table schemas. Schema inference is not used, and all columns are nullable."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]

# Columns are in file order, as CSV fields map by position. The "lenght" typo comes from the source.
RAW_TABLES = {
    "raw_customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "bigint",
        "customer_city": "string",
        "customer_state": "string",
    },
    "raw_sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "bigint",
        "seller_city": "string",
        "seller_state": "string",
    },
    "raw_products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_name_lenght": "decimal(10,2)",
        "product_description_lenght": "decimal(10,2)",
        "product_photos_qty": "decimal(10,2)",
        "product_weight_g": "decimal(10,2)",
        "product_length_cm": "decimal(10,2)",
        "product_height_cm": "decimal(10,2)",
        "product_width_cm": "decimal(10,2)",
    },
    "raw_category_translation": {
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
    "raw_orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "timestamp_ntz",
        "order_approved_at": "timestamp_ntz",
        "order_delivered_carrier_date": "timestamp_ntz",
        "order_delivered_customer_date": "timestamp_ntz",
        "order_estimated_delivery_date": "timestamp_ntz",
    },
    "raw_order_items": {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "timestamp_ntz",
        "price": "decimal(18,2)",
        "freight_value": "decimal(18,2)",
    },
    "raw_payments": {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": "decimal(18,2)",
    },
    "raw_reviews": {
        "review_id": "string",
        "order_id": "string",
        "review_score": "int",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": "timestamp_ntz",
        "review_answer_timestamp": "timestamp_ntz",
    },
    "raw_geolocation": {
        "geolocation_zip_code_prefix": "bigint",
        "geolocation_lat": "decimal(23,20)",
        "geolocation_lng": "decimal(23,20)",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
}

_UPDATE_COLUMNS = {"update_id": "bigint", "change_date": "date"}
_SNAPSHOT_COLUMNS = {"snapshot_date": "date", "received_date": "date"}

# Feeds received between full loads: record updates, catalog snapshots and unparsed CSV records.
FEEDS = {
    "product_updates": _UPDATE_COLUMNS | RAW_TABLES["raw_products"],
    "seller_updates": _UPDATE_COLUMNS | RAW_TABLES["raw_sellers"],
    "product_snapshots": _SNAPSHOT_COLUMNS | RAW_TABLES["raw_products"],
    "landing_records": {
        "record_id": "bigint",
        "batch_date": "date",
        "target_table": "string",
        "source_file": "string",
        "record_no": "bigint",
        "record_text": "string",
    },
}

SOURCE_TABLES = RAW_TABLES | FEEDS


def get_schema_ddl(table: str) -> str:
    """Return a source table's schema as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in SOURCE_TABLES[table].items()
    )
