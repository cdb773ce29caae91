SELECT 'rows' AS section, table_name AS subject, row_count FROM build_warehouse_core
UNION ALL
SELECT 'check', check_name, failed_rows FROM dq_results_log WHERE table_name = 'fact_order_item'
UNION ALL
SELECT 'check', 'duplicate_grain', count() FILTER (n > 1)
FROM (SELECT count() AS n FROM fact_order_item GROUP BY order_id, order_item_id)
