SELECT DISTINCT order_status, CASE
    WHEN order_status IN ('created', 'approved', 'invoiced', 'unavailable', 'canceled')
        THEN 'Order ' || order_status
    ELSE ifnull(MAP {
        'processing': 'Order being processed',
        'shipped': 'Order shipped but not yet delivered',
        'delivered': 'Order delivered to customer'
    }[order_status], 'Unknown status')
END AS order_status_description
FROM stg_orders
WHERE order_status IS NOT NULL
