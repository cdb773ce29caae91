SELECT 'payment_type' AS section, payment_type AS subject, count() AS row_count,
    sum(payment_value) AS total_payment_value
FROM stg_payments GROUP BY ALL
UNION ALL SELECT 'review_sentiment', review_sentiment, count(), NULL FROM stg_reviews GROUP BY ALL
UNION ALL SELECT 'delivery_status', delivery_performance_status, count(), NULL
FROM stg_orders GROUP BY ALL
UNION ALL SELECT 'check', check_name, failed_rows, NULL FROM dq_results_log WHERE table_name ^@ 'stg'
UNION ALL SELECT 'rows', table_name, row_count, NULL FROM build_staging_layer
