SELECT order_id,
    strftime(order_purchase_timestamp, '%Y%m%d')::INT AS order_purchase_date_sk,
    strftime(order_approved_at, '%Y%m%d')::INT AS order_approved_date_sk,
    strftime(order_delivered_carrier_date, '%Y%m%d')::INT AS order_delivered_carrier_date_sk,
    strftime(order_delivered_customer_date, '%Y%m%d')::INT AS order_delivered_customer_date_sk,
    strftime(order_estimated_delivery_date, '%Y%m%d')::INT AS order_estimated_delivery_date_sk,
    c.customer_id, order_status, delivery_days, delay_days, is_late_delivery,
    delivery_performance_status,
    count(order_item_id) AS item_count,
    count(DISTINCT seller_id) AS seller_count,
    ifnull(sum(price), 0) AS total_order_value,
    ifnull(sum(freight_value), 0) AS total_freight_value
FROM accepted_orders o
LEFT JOIN accepted_items USING (order_id)
LEFT JOIN dim_customer c ON c.customer_id = o.customer_id
GROUP BY ALL
