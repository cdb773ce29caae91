SELECT MAP {0: 'month_region', 1: 'month', 2: 'region', 3: 'total'}[grouping(month, customer_region)]
        AS level,
    year, month, customer_region, count() AS order_item_count,
    count(DISTINCT order_id) AS orders, count(DISTINCT customer_unique_id) AS buyers,
    count(DISTINCT product_id) AS products, count(DISTINCT seller_id) AS sellers
FROM valid_sales
GROUP BY CUBE ((year, month), customer_region)
HAVING count() > 0
