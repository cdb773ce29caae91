SELECT order_id, order_status, ifnull(billed, 0) AS billed_value, ifnull(paid, 0) AS paid_value,
    paid_value - billed_value AS difference,
    CASE WHEN billed IS NULL THEN 'no_items' WHEN paid IS NULL THEN 'no_payments'
        WHEN paid > billed THEN 'overpaid' ELSE 'underpaid' END AS finding
FROM (SELECT order_id, sum(if(is_valid, item_total_value, 0)) AS billed FROM sold_items GROUP BY ALL)
FULL JOIN (SELECT order_id, sum(greatest(payment_value, 0)) AS paid FROM fact_payment GROUP BY ALL)
    USING (order_id)
LEFT JOIN fact_delivery USING (order_id)
WHERE difference <> 0
