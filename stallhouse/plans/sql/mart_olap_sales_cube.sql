SELECT grouping(year, customer_region, product_category_name_english) AS grouping_level,
    year, customer_region, product_category_name_english,
    sum(price) AS total_revenue, sum(freight_value) AS total_freight_value,
    count() AS order_item_count, count(DISTINCT order_id) AS order_count
FROM valid_sales
GROUP BY CUBE (year, customer_region, product_category_name_english)
HAVING count() > 0
