SELECT customer_region, count(DISTINCT (order_id, product_category_name_english)) AS order_count,
    sum(price) AS total_revenue, sum(freight_value) AS total_freight_value
FROM valid_sales
GROUP BY ALL
