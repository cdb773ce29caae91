SELECT 'fact_payment' AS table_name, count() AS row_count, count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count,
    (SELECT count(DISTINCT p) FROM stg_payments p) - count() AS quarantined_rows
FROM fact_payment
UNION ALL
SELECT 'fact_review', count(), count(DISTINCT order_id), count(DISTINCT customer_id),
    (SELECT count() FROM stg_reviews) - count()
FROM fact_review
UNION ALL
SELECT 'fact_delivery', count(), count(DISTINCT order_id), count(DISTINCT customer_id),
    (SELECT count() FROM stg_orders) - count()
FROM fact_delivery
