SELECT order_id, payment_sequential, full_date AS purchase_date, customer_state, customer_region,
    payment_type, installment_band, payment_installments, payment_value
FROM fact_payment
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_date ON date_sk = order_purchase_date_sk
