SELECT DISTINCT
    * EXCLUDE (took, overran) REPLACE (lower(trim(order_status, ' ')) AS order_status),
    date(order_purchase_timestamp) AS order_purchase_date,
    date(order_approved_at) AS order_approved_date,
    date(order_delivered_carrier_date) AS order_delivered_carrier_date_only,
    date(order_delivered_customer_date) AS order_delivered_customer_date_only,
    date(order_estimated_delivery_date) AS order_estimated_delivery_date_only,
    sign(took) * ((abs(took) + 432000000) // 864000000) * 0.01 AS delivery_days,
    sign(overran) * ((abs(overran) + 432000000) // 864000000) * 0.01 AS delay_days,
    ifnull(overran > 0, false) AS is_late_delivery,
    if(order_delivered_customer_date IS NULL, 'not_delivered',
        if(overran > 0, 'delivered_late', 'delivered_on_time')) AS delivery_performance_status
FROM (
    SELECT *,
        epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp) AS took,
        epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date) AS overran
    FROM raw_orders
)
