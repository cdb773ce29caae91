SELECT date(order_purchase_timestamp) AS purchase_date, count() AS order_count,
    count() FILTER (is_late_delivery) AS late_order_count,
    count(order_delivered_customer_date) FILTER (NOT is_late_delivery) AS on_time_order_count,
    count() - count(order_delivered_customer_date) AS not_delivered_order_count
FROM orders_upsert
GROUP BY ALL
