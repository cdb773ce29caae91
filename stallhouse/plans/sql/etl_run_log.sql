SELECT batch_date, if(failure_kind IS NULL, 'SUCCESS', 'FAILED') AS status, failure_kind,
    if(failure_kind IS NULL, records, 0) AS rows_read, rows_read AS rows_loaded
FROM (
    SELECT batch_date, sum(rows_read)::BIGINT AS records, CASE
        WHEN NOT list_has_all(list(target_table), ['raw_customers', 'raw_sellers', 'raw_products',
            'raw_category_translation', 'raw_orders', 'raw_order_items', 'raw_payments',
            'raw_reviews', 'raw_geolocation']) THEN 'missing_file'
        WHEN sum(rows_rejected) > 0 THEN 'bad_record'
    END AS failure_kind
    FROM file_load_log
    GROUP BY ALL
)
