SELECT 'mart_sales_performance' AS table_name, count() AS row_count,
    sum(order_count)::BIGINT AS order_total, sum(total_revenue) AS amount_total
FROM mart_sales_performance
UNION ALL
SELECT 'mart_delivery_performance', count(), sum(order_count)::BIGINT, sum(total_order_value)
FROM mart_delivery_performance
UNION ALL
SELECT 'mart_customer_satisfaction', count(), sum(reviewed_order_count)::BIGINT, NULL
FROM mart_customer_satisfaction
UNION ALL
SELECT 'mart_seller_scorecard', count(), sum(order_count)::BIGINT, sum(total_revenue)
FROM mart_seller_scorecard
