SELECT 'dim_date' AS table_name, count() AS row_count, 0 AS quarantined_rows FROM dim_date
UNION ALL SELECT 'dim_order_status', count(), 0 FROM dim_order_status
UNION ALL SELECT 'dim_payment_type', count(), 0 FROM dim_payment_type
UNION ALL SELECT 'dim_customer', count(), (SELECT count() FROM stg_customers) - count()
FROM dim_customer
UNION ALL SELECT 'dim_product', count(), (SELECT count() FROM stg_products) - count()
FROM dim_product
UNION ALL SELECT 'dim_seller', count(), (SELECT count() FROM stg_sellers) - count()
FROM dim_seller
UNION ALL SELECT 'fact_order_item', count(), (SELECT count(DISTINCT i) FROM stg_order_items i) - count()
FROM fact_order_item
