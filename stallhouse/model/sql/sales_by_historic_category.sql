SELECT year(purchase_date) AS year,
    at_sale.product_category_name_english AS category_at_sale,
    today.product_category_name_english AS category_now,
    count() AS order_item_count,
    count(DISTINCT i.product_id) AS product_count,
    sum(price) AS total_revenue
FROM sold_items i
LEFT JOIN scd2_product_history at_sale ON at_sale.product_id = i.product_id
    AND purchase_date >= at_sale.valid_from AND purchase_date < at_sale.valid_to
LEFT JOIN scd2_product_history today ON today.product_id = i.product_id AND today.is_current
WHERE is_valid
GROUP BY ALL
