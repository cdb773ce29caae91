SELECT 'payments' AS object_name, (SELECT count() FROM stg_payments) AS staging_count,
    count() AS warehouse_count, count() - count(customer_id) AS missing_customer_sk,
    count() - count(payment_type) AS missing_payment_type_sk,
    count() - count() FILTER (payment_value >= 0) AS invalid_payment_value_count
FROM fact_payment
UNION ALL
SELECT 'reviews', (SELECT count() FROM stg_reviews), count(), count() - count(customer_id), NULL, NULL
FROM fact_review
UNION ALL
SELECT 'deliveries / orders', (SELECT count() FROM stg_orders), count(),
    count() - count(customer_id), NULL, NULL
FROM fact_delivery
