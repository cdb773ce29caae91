WITH milestones AS (
    SELECT order_id, unnest([1, 2, 3, 4]) AS place,
        unnest(['purchase', 'approval', 'carrier', 'delivery']) AS step,
        unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
            order_delivered_customer_date]) AS moment
    FROM accepted_orders
)
SELECT order_id, a.step AS earlier_step, b.step AS later_step,
    epoch(a.moment - b.moment) AS seconds_backwards
FROM milestones a
JOIN milestones b USING (order_id)
WHERE a.place < b.place AND a.moment > b.moment
