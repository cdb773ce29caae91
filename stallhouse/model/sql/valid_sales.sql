-- Valid items with their purchase date and the attributes of their customer and product.
SELECT *, date(strptime(order_purchase_date_sk::TEXT, '%Y%m%d')) AS bought,
    year(bought) AS year, quarter(bought) AS quarter, month(bought) AS month
FROM fact_order_item
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_product USING (product_id)
WHERE price >= 0 AND freight_value >= 0
