WITH gradings AS (
    SELECT DISTINCT seller_id, last_day(purchase_date) + 1 AS valid_from FROM sold_items
), grades AS (
    SELECT g.seller_id, valid_from, CASE
        WHEN count(price) = 0 THEN 'No Sales'
        WHEN sum(price) < 10000 THEN 'Low Volume Seller'
        WHEN sum(price) < 50000 OR count() FILTER (is_late_delivery) > 0.15 * count()
            THEN 'Standard Seller'
        ELSE 'Top Seller'
    END AS grade
    FROM gradings g
    JOIN sold_items i ON i.seller_id = g.seller_id AND purchase_date < valid_from
    GROUP BY ALL
    UNION ALL SELECT seller_id, valid_from, 'No Sales' FROM dim_seller
), changes AS (
    FROM grades
    QUALIFY grade IS DISTINCT FROM lag(grade) OVER (PARTITION BY seller_id ORDER BY valid_from)
)
SELECT seller_id, grade AS seller_performance_segment, valid_from,
    lead(valid_from, 1, DATE '9999-12-31') OVER timeline AS valid_to,
    lead(valid_from) OVER timeline IS NULL AS is_current,
    md5(concat_ws('|', seller_region, grade)) AS record_hash
FROM changes
JOIN (SELECT seller_id, seller_region FROM dim_seller) USING (seller_id)
WINDOW timeline AS (PARTITION BY seller_id ORDER BY valid_from)
