SELECT delivery_performance_status, count() AS order_count,
    round((sum(delivery_days) * 1000)::BIGINT // count(delivery_days) * 0.001, 2)
        AS avg_delivery_days,
    round((sum(delay_days) * 1000)::BIGINT // count(delay_days) * 0.001, 2) AS avg_delay_days
FROM accepted_orders
GROUP BY ALL
