SELECT year(bought) AS year, month(bought) AS month, monthname(bought) AS month_name,
    customer_state, customer_region, delivery_performance_status,
    count() AS order_count,
    count() FILTER (is_late_delivery) AS late_order_count,
    count(order_delivered_customer_date_sk) FILTER (NOT is_late_delivery) AS on_time_order_count,
    count() - count(order_delivered_customer_date_sk) AS not_delivered_order_count,
    round((sum(delivery_days) * 1000)::BIGINT // count(delivery_days) * 0.001, 2)
        AS avg_delivery_days,
    round((sum(delay_days) * 1000)::BIGINT // count(delay_days) * 0.001, 2) AS avg_delay_days,
    round((late_order_count * 100000)::BIGINT // order_count * 0.00001, 4) AS late_delivery_rate,
    round((on_time_order_count * 100000)::BIGINT // order_count * 0.00001, 4)
        AS on_time_delivery_rate,
    sum(total_order_value) AS total_order_value,
    sum(total_freight_value) AS total_freight_value,
    round((sum(item_count) * 1000)::BIGINT // count(item_count) * 0.001, 2) AS avg_items_per_order,
    round((sum(seller_count) * 1000)::BIGINT // count(seller_count) * 0.001, 2)
        AS avg_sellers_per_order
FROM (SELECT *, strptime(order_purchase_date_sk::TEXT, '%Y%m%d') AS bought FROM fact_delivery)
LEFT JOIN dim_customer USING (customer_id)
GROUP BY 1, 2, 3, 4, 5, 6
