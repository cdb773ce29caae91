-- The distance comes from the chord between the two points on the unit sphere.
WITH points AS (
    SELECT geolocation_zip_code_prefix AS prefix, radians(avg_latitude) AS lat,
        radians(avg_longitude) AS lng, [cos(lat) * cos(lng), cos(lat) * sin(lng), sin(lat)] AS xyz
    FROM stg_geolocation
    WHERE avg_latitude + avg_longitude IS NOT NULL
)
SELECT seller_state, customer_state, count() AS item_count,
    count(a.prefix + b.prefix) AS located_item_count,
    count() FILTER (is_late_delivery) AS late_item_count,
    sum(freight_value) AS total_freight_value,
    mean(2 * 6371 * asin(list_distance(a.xyz, b.xyz) / 2)) AS avg_distance_km,
    mean(delivery_days) AS avg_delivery_days
FROM valid_sales
JOIN dim_seller USING (seller_id)
LEFT JOIN points a ON a.prefix = seller_zip_code_prefix
LEFT JOIN points b ON b.prefix = customer_zip_code_prefix
WHERE customer_id IS NOT NULL
GROUP BY ALL
