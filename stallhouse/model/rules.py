"""Business rules for the warehouse.

Each classification maps labels to SQL conditions. The first matching condition sets the label.
"""

OTHERWISE = "true"

# The five regions of Brazil and their state codes.
REGION_STATES = {
    "Southeast": ("SP", "RJ", "MG", "ES"),
    "South": ("PR", "SC", "RS"),
    "Central-West": ("DF", "GO", "MT", "MS"),
    "Northeast": ("BA", "SE", "AL", "PE", "PB", "RN", "CE", "PI", "MA"),
    "North": ("AM", "RR", "AP", "PA", "TO", "RO", "AC"),
}
UNKNOWN_REGION = "Unknown"

# Product weight bands, in grams.
WEIGHT_BANDS = {
    "Light": "product_weight_g < 500",
    "Medium": "product_weight_g < 5000",
    "Heavy": "product_weight_g >= 5000",
    "Unknown": OTHERWISE,
}

# Product size bands. `volume` is in cubic centimetres, and null if length, height or width is null.
SIZE_BANDS = {
    "Small": "volume < 1000",
    "Medium": "volume < 10000",
    "Large": "volume >= 10000",
    "Unknown": OTHERWISE,
}

# Order milestones, in expected chronological order.
MILESTONES = {
    "purchase": "order_purchase_timestamp",
    "approval": "order_approved_at",
    "carrier": "order_delivered_carrier_date",
    "delivery": "order_delivered_customer_date",
}

# Delivery outcomes. An order with no estimated delivery date is never classified as late.
DELIVERY_OUTCOMES = {
    "not_delivered": "order_delivered_customer_date IS NULL",
    "delivered_late": "order_delivered_customer_date > order_estimated_delivery_date",
    "delivered_on_time": OTHERWISE,
}

# Payment installment count bands. Zero and negative counts fall into the last band.
INSTALLMENT_BANDS = {
    "Unknown": "payment_installments IS NULL",
    "Single Payment": "payment_installments = 1",
    "2-3 Installments": "payment_installments IN (2, 3)",
    "4-6 Installments": "payment_installments IN (4, 5, 6)",
    "7+ Installments": OTHERWISE,
}

# Sentiment by review score, including scores outside the usual 1 to 5 range.
SENTIMENTS = {
    "Positive": "review_score >= 4",
    "Neutral": "review_score = 3",
    "Negative": "review_score <= 2",
    "Unknown": OTHERWISE,
}

# Order statuses in lifecycle order, with their descriptions for the status dimension.
STATUS_DESCRIPTIONS = {
    "created": "Order created",
    "approved": "Order approved",
    "invoiced": "Order invoiced",
    "processing": "Order being processed",
    "shipped": "Order shipped but not yet delivered",
    "delivered": "Order delivered to customer",
    "unavailable": "Order unavailable",
    "canceled": "Order canceled",
}
UNKNOWN_STATUS = "Unknown status"

# Statuses of orders that have not shipped, and of orders that will never be delivered.
NOT_SHIPPED_STATUSES = ("created", "approved", "invoiced", "processing", "unavailable")
CANCELED_STATUSES = ("unavailable", "canceled")

# Seller dimension segments use all items: `revenue` includes negative prices, and `late_share`
# is the share of items, not of orders.
PERFORMANCE_SEGMENTS = {
    "Top Seller": "revenue >= 50000 AND late_share <= 0.15",
    "Standard Seller": "revenue >= 10000",
    "Low Volume Seller": "revenue IS NOT NULL",
    "No Sales": OTHERWISE,
}

# Scorecard segments use the scorecard's rounded metrics. A null metric never penalizes a seller.
SCORECARD_SEGMENTS = {
    "Excellent": (
        "total_revenue >= 50000"
        " AND (late_delivery_rate > 0.15 OR avg_review_score < 4) IS NOT TRUE"
    ),
    "Good": "total_revenue >= 10000 AND (avg_review_score < 3.5) IS NOT TRUE",
    "Needs Attention": "late_delivery_rate > 0.30 OR avg_review_score < 3",
    "Standard": OTHERWISE,
}

# Only rows matching these predicates count as sales and as payments received.
VALID_ITEM = "NOT has_invalid_price AND NOT has_invalid_freight"
VALID_PAYMENT = "payment_value >= 0"

# A change to an SCD2 column creates a new version; SCD1 columns are overwritten in place.
PRODUCT_SCD2_COLUMNS = (
    "product_category_name_english",
    "product_weight_band",
    "product_size_band",
)
PRODUCT_SCD1_COLUMNS = (
    "product_name_length",
    "product_description_length",
    "product_photos_qty",
)
SELLER_SCD2_COLUMNS = ("seller_region", "seller_performance_segment")

# Default `valid_from` for products and sellers with no dated sale.
HISTORY_START = "DATE '2016-01-01'"

# Natural key of each staging table. Only reviews may have duplicate keys in the warehouse.
NATURAL_KEYS = {
    "stg_customers": ("customer_id",),
    "stg_products": ("product_id",),
    "stg_sellers": ("seller_id",),
    "stg_orders": ("order_id",),
    "stg_order_items": ("order_id", "order_item_id"),
    "stg_payments": ("order_id", "payment_sequential"),
    "stg_reviews": ("review_id", "order_id"),
}
NON_UNIQUE_KEY_TABLES = ("stg_reviews",)
