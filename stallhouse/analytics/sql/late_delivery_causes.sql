-- Stages are counted in hundredths of a day, each rounded on its own before the mean is taken.
WITH timed AS (
    SELECT year(order_purchase_date) AS year, month(order_purchase_date) AS month,
        CASE
            WHEN delivery_performance_status = 'delivered_on_time' THEN 'on_time'
            WHEN order_delivered_carrier_date IS NULL OR deadline IS NULL THEN 'unknown'
            WHEN order_delivered_carrier_date > deadline THEN 'seller'
            ELSE 'carrier'
        END AS cause,
        [round(span // 86400000 * 0.1)::BIGINT FOR span IN [
            epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp),
            epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at),
            epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date),
            epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)
        ]] AS took
    FROM accepted_orders
    LEFT JOIN (SELECT order_id, max(shipping_limit_date) AS deadline FROM accepted_items GROUP BY 1)
        USING (order_id)
    WHERE delivery_performance_status <> 'not_delivered'
)
SELECT year, month, cause, count() AS order_count,
    round(sum(took[1])::BIGINT * 10 // count(took[1]) * 0.001, 2) AS avg_approval_days,
    round(sum(took[2])::BIGINT * 10 // count(took[2]) * 0.001, 2) AS avg_handling_days,
    round(sum(took[3])::BIGINT * 10 // count(took[3]) * 0.001, 2) AS avg_transit_days,
    round(sum(took[4])::BIGINT * 10 // count(took[4]) * 0.001, 2) AS avg_delay_days
FROM timed
GROUP BY ALL
