SELECT payment_type, count() AS payment_count, sum(payment_value) AS total_payment_value
FROM stg_payments
GROUP BY ALL
