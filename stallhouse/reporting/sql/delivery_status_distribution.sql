SELECT delivery_performance_status, count() AS order_count FROM stg_orders GROUP BY ALL
