SELECT payment_type, installment_band FROM stg_payments GROUP BY ALL
