SELECT row_number() OVER (ORDER BY sum(price) DESC, product_category_name_english) AS position,
    product_category_name_english, count(DISTINCT order_id) AS order_count,
    sum(price) AS total_revenue, sum(freight_value) AS total_freight_value
FROM valid_sales
GROUP BY product_category_name_english
QUALIFY position <= 10
