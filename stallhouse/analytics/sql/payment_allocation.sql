WITH paid AS (
    SELECT order_id, payment_type, (sum(payment_value) * 100)::HUGEINT AS cents
    FROM fact_payment WHERE payment_value >= 0 GROUP BY ALL
), weighted AS (
    SELECT order_id, order_item_id, product_id, seller_id,
        if(max(item_total_value) OVER (PARTITION BY order_id) = 0, 1, item_total_value * 100)::HUGEINT
            AS weight
    FROM fact_order_item WHERE NOT has_invalid_price AND NOT has_invalid_freight
), running AS (
    SELECT *, ifnull(
        (10 * cents * sum(weight) OVER (PARTITION BY order_id, payment_type ORDER BY order_item_id)
            // sum(weight) OVER (PARTITION BY order_id, payment_type) + 5) // 10,
        cents) AS so_far
    FROM paid LEFT JOIN weighted USING (order_id)
)
SELECT order_id, payment_type, order_item_id, product_id, seller_id,
    (so_far - lag(so_far, 1, 0) OVER (PARTITION BY order_id, payment_type ORDER BY order_item_id))
        ::DECIMAL(26, 0) * 0.01 AS allocated_value
FROM running
