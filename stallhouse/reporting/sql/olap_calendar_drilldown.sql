SELECT MAP {0: 'month', 1: 'quarter', 3: 'year', 7: 'total'}[grouping(year, quarter, month)] AS level,
    year, quarter, month,
    sum(price) AS total_revenue, sum(freight_value) AS total_freight_value,
    count() AS order_item_count, count(DISTINCT order_id) AS order_count
FROM valid_sales
GROUP BY ROLLUP (year, quarter, month)
HAVING count() > 0
