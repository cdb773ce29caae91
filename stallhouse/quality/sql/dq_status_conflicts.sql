SELECT order_id, order_status, CASE
    WHEN order_status = 'delivered' THEN if(arrived, NULL, 'delivery_missing')
    WHEN arrived THEN 'delivery_unexpected'
    WHEN order_status = 'shipped' THEN if(handed_over, NULL, 'handover_missing')
    WHEN order_status <> 'canceled' AND handed_over THEN 'handover_unexpected'
END AS finding, delivery_performance_status
FROM (
    SELECT *, order_delivered_customer_date IS NOT NULL AS arrived,
        order_delivered_carrier_date IS NOT NULL AS handed_over
    FROM accepted_orders
)
JOIN dim_order_status USING (order_status)
WHERE order_status_description <> 'Unknown status' AND finding IS NOT NULL
