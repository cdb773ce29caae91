SELECT bought AS purchase_date, product_category_name_english, count() AS order_item_count,
    sum(price) AS total_revenue, sum(freight_value) AS total_freight_value
FROM valid_sales
GROUP BY ALL
