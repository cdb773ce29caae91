SELECT customer_region,
    sum(order_count)::BIGINT AS delivery_orders,
    sum(late_order_count)::BIGINT AS late_orders,
    weighted_avg(late_delivery_rate, order_count) AS late_delivery_rate,
    weighted_avg(on_time_delivery_rate, order_count) AS on_time_delivery_rate,
    weighted_avg(avg_delivery_days, order_count) AS avg_delivery_days
FROM mart_delivery_performance
GROUP BY customer_region
