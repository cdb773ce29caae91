SELECT order_id, payment_sequential, order_purchase_date_sk, customer_id, payment_type,
    installment_band, order_status, payment_installments, payment_value
FROM (SELECT DISTINCT * FROM stg_payments)
LEFT JOIN fact_delivery USING (order_id)
WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
QUALIFY count() OVER (PARTITION BY order_id, payment_sequential) = 1
