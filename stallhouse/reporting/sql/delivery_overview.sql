SELECT delivery_performance_status, sum(order_count)::BIGINT AS order_count,
    round((sum(avg_delivery_days) * 1000)::BIGINT // count(avg_delivery_days) * 0.001, 2)
        AS avg_delivery_days,
    round((sum(avg_delay_days) * 1000)::BIGINT // count(avg_delay_days) * 0.001, 2)
        AS avg_delay_days,
    round((sum(late_delivery_rate) * 100000)::BIGINT // count(late_delivery_rate) * 0.00001, 4)
        AS avg_late_delivery_rate
FROM mart_delivery_performance
GROUP BY ALL
