SELECT s.*,
    ifnull(grade, 'No Sales') AS seller_performance_segment,
    ifnull(first_sale, DATE '2016-01-01') AS valid_from,
    DATE '9999-12-31' AS valid_to,
    true AS is_current,
    md5(concat_ws('|', seller_region, seller_performance_segment)) AS record_hash
FROM stg_sellers s
LEFT JOIN (
    SELECT seller_id, min(purchase_date) AS first_sale, CASE
        WHEN sum(price) < 10000 THEN 'Low Volume Seller'
        WHEN sum(price) >= 50000 AND count() FILTER (is_late_delivery) <= 0.15 * count()
            THEN 'Top Seller'
        WHEN count(price) > 0 THEN 'Standard Seller'
    END AS grade
    FROM sold_items
    GROUP BY seller_id
) USING (seller_id)
WHERE seller_id IS NOT NULL
QUALIFY count() OVER (PARTITION BY seller_id) = 1
