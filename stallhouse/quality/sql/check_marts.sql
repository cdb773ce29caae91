SELECT 'fact_order_item' AS source_name, count() AS row_count, count() AS order_item_count,
    sum(price) AS total_revenue
FROM valid_sales
UNION ALL
SELECT 'mart_sales_performance', count(), sum(order_item_count)::BIGINT, sum(total_revenue)
FROM mart_sales_performance
UNION ALL
SELECT 'mart_seller_scorecard', count(), sum(order_item_count)::BIGINT, sum(total_revenue)
FROM mart_seller_scorecard
