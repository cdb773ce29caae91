SELECT order_id, order_item_id, full_date AS purchase_date, customer_state, customer_region,
    product_category_name_english, seller_state, seller_performance_segment, order_status, price,
    freight_value, item_total_value, delivery_performance_status
FROM fact_order_item
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_seller USING (seller_id)
LEFT JOIN dim_date ON date_sk = order_purchase_date_sk
