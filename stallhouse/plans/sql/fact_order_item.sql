SELECT order_id, order_item_id, order_purchase_date_sk, order_approved_date_sk,
    order_delivered_customer_date_sk, order_estimated_delivery_date_sk,
    strftime(shipping_limit_date, '%Y%m%d')::INT AS shipping_limit_date_sk,
    customer_id, p.product_id, s.seller_id, order_status, price, freight_value, item_revenue,
    item_total_value, delivery_days, delay_days, is_late_delivery, delivery_performance_status,
    has_invalid_price, has_invalid_freight
FROM accepted_items i
LEFT JOIN fact_delivery USING (order_id)
LEFT JOIN dim_product p ON p.product_id = i.product_id
LEFT JOIN dim_seller s ON s.seller_id = i.seller_id
