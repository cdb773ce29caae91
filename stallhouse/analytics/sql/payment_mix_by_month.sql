SELECT *, total_payment_value / nullif(sum(total_payment_value) OVER (PARTITION BY year, month), 0)
    AS value_share
FROM (
    SELECT year, month, payment_type, installment_band, count() AS payment_count,
        count(DISTINCT order_id) AS order_count, sum(payment_value) AS total_payment_value
    FROM fact_payment
    LEFT JOIN dim_date ON date_sk = order_purchase_date_sk
    WHERE payment_value >= 0
    GROUP BY ALL
)
