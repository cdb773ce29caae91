SELECT year, month, monthname(bought) AS month_name, customer_state, customer_region,
    product_category_name_english,
    count(DISTINCT order_id) AS order_count,
    count() AS order_item_count,
    count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT product_id) AS product_count,
    count(DISTINCT seller_id) AS seller_count,
    sum(price) AS total_revenue,
    sum(freight_value) AS total_freight_value,
    sum(item_total_value) AS total_order_item_value,
    round((total_revenue * 1000)::BIGINT // order_item_count * 0.001, 2) AS avg_item_price,
    round((total_freight_value * 1000)::BIGINT // order_item_count * 0.001, 2) AS avg_freight_value,
    round((total_revenue * 1000)::BIGINT // order_count * 0.001, 2) AS average_order_value,
    round((total_freight_value * 10000000)::BIGINT // nullif(total_revenue * 100, 0)::BIGINT * 0.00001, 4)
        AS freight_to_revenue_ratio
FROM valid_sales
GROUP BY 1, 2, 3, 4, 5, 6
