WITH placed AS (
    SELECT i.price, CASE
        WHEN i.order_id IS NULL OR i.order_item_id IS NULL THEN 'null_key'
        WHEN f.order_id IS NULL THEN 'conflicting_key'
        WHEN row_number() OVER (PARTITION BY i.order_id, i.order_item_id) > 1 THEN 'repeat'
        WHEN f.has_invalid_price THEN 'invalid_price'
        WHEN f.has_invalid_freight THEN 'invalid_freight'
        WHEN f.seller_id IS NULL THEN 'unknown_seller'
        ELSE 'reported'
    END AS disposition
    FROM raw_order_items i
    LEFT JOIN fact_order_item f ON f.order_id = i.order_id AND f.order_item_id = i.order_item_id
)
SELECT disposition, count() AS row_count, ifnull(sum(price), 0) AS total_price
FROM placed
GROUP BY ALL
