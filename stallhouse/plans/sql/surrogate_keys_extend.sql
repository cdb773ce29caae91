SELECT customer_id, if(bool_and(batch_date IS NOT NULL), min(batch_date), NULL) AS first_batch_date
FROM (
    SELECT v[1] AS customer_id, batch_date
    FROM checked_records
    WHERE target_table = 'raw_customers' AND reject_reason IS NULL
    UNION ALL SELECT customer_id, NULL FROM raw_customers
)
WHERE customer_id IS NOT NULL
GROUP BY ALL
