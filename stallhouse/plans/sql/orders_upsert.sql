WITH sent AS (
    SELECT v[1] AS order_id, v[2] AS customer_id, lower(trim(v[3], ' ')) AS order_status,
        v[4]::TIMESTAMP AS order_purchase_timestamp, v[5]::TIMESTAMP AS order_approved_at,
        v[6]::TIMESTAMP AS order_delivered_carrier_date,
        v[7]::TIMESTAMP AS order_delivered_customer_date,
        v[8]::TIMESTAMP AS order_estimated_delivery_date,
        round(date_diff('second', v[4]::TIMESTAMP, v[7]::TIMESTAMP) * 10 // 864 * 0.001, 2)
            AS delivery_days,
        round(date_diff('second', v[8]::TIMESTAMP, v[7]::TIMESTAMP) * 10 // 864 * 0.001, 2)
            AS delay_days,
        ifnull(v[7] > v[8], false) AS is_late_delivery,
        if(v[7] IS NULL, 'not_delivered', if(v[7] > v[8], 'delivered_late', 'delivered_on_time'))
            AS delivery_performance_status,
        batch_date AS last_batch_date
    FROM checked_records
    WHERE target_table = 'raw_orders' AND reject_reason IS NULL AND v[1] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY v[1] ORDER BY batch_date DESC, record_id DESC) = 1
)
FROM sent
UNION ALL BY NAME
SELECT COLUMNS(lambda name: NOT regexp_matches(name, '(_only|purchase_date|approved_date)$'))
FROM accepted_orders
ANTI JOIN sent USING (order_id)
