SELECT
    * REPLACE (
        if(trim(payment_type, ' ') <> '', lower(trim(payment_type, ' ')), 'unknown') AS payment_type
    ),
    CASE
        WHEN payment_installments IS NULL THEN 'Unknown'
        WHEN payment_installments = 1 THEN 'Single Payment'
        WHEN payment_installments IN (2, 3) THEN '2-3 Installments'
        WHEN payment_installments IN (4, 5, 6) THEN '4-6 Installments'
        ELSE '7+ Installments'
    END AS installment_band
FROM raw_payments
