-- Every order is looked at again on every day on which anything happened in its region.
WITH waits AS (
    SELECT customer_region, order_purchase_date AS placed,
        ifnull(order_delivered_customer_date_only, DATE '9999-12-31') AS ended,
        if(order_estimated_delivery_date_only < placed, placed, order_estimated_delivery_date_only + 1)
            AS due
    FROM accepted_orders
    LEFT JOIN dim_customer USING (customer_id)
    WHERE ended >= placed AND (
        order_delivered_customer_date IS NOT NULL
        OR ifnull(order_status, '') NOT IN ('canceled', 'unavailable')
    )
), days AS (
    SELECT DISTINCT customer_region, unnest([placed, ended, if(due < ended, due, NULL)]) AS day
    FROM waits
)
SELECT d.customer_region, day,
    count() FILTER (placed = day) AS placed_orders,
    count() FILTER (ended = day) AS delivered_orders,
    count() FILTER (placed <= day AND day < ended) AS open_orders,
    count() FILTER (due <= day AND day < ended) AS overdue_orders
FROM days d
JOIN waits w ON w.customer_region IS NOT DISTINCT FROM d.customer_region
WHERE day < DATE '9999-12-31'
GROUP BY ALL
