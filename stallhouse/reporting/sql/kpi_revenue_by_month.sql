SELECT year, month, month_name, sum(total_revenue) AS total_revenue,
    sum(total_freight_value) AS total_freight_value, sum(order_count)::BIGINT AS total_orders,
    sum(total_revenue) / sum(order_count) AS average_order_value
FROM mart_sales_performance
GROUP BY ALL
