SELECT MAP {0: 'state', 1: 'region', 3: 'total'}[grouping(customer_region, customer_state)] AS level,
    customer_region, customer_state,
    sum(price) AS total_revenue, sum(freight_value) AS total_freight_value,
    count() AS order_item_count, count(DISTINCT order_id) AS order_count
FROM valid_sales
WHERE year = 2018
GROUP BY ROLLUP (customer_region, customer_state)
HAVING count() > 0
