SELECT *, buyer_count / first(buyer_count) OVER (PARTITION BY cohort_month ORDER BY months_since)
    AS retention_rate
FROM (
    SELECT date(date_trunc('month', first_order)) AS cohort_month,
        date_diff('month', first_order, full_date) AS months_since,
        count(DISTINCT customer_unique_id) AS buyer_count, count() AS order_count,
        sum(total_order_value) AS total_order_value
    FROM (
        SELECT *, min(full_date) OVER (PARTITION BY customer_unique_id) AS first_order
        FROM fact_delivery
        JOIN dim_customer USING (customer_id)
        JOIN dim_date ON date_sk = order_purchase_date_sk
        WHERE customer_unique_id IS NOT NULL
    )
    GROUP BY ALL
)
