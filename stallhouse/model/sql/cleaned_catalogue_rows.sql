-- Products as first listed, after each edit (update_id) and in each later extract (snapshot_date).
SELECT
    update_id, change_date, snapshot_date, received_date, product_id,
    if(trim(p.product_category_name, ' ') <> '', trim(p.product_category_name, ' '), 'unknown')
        AS category,
    if(trim(t.english, ' ') <> '', trim(t.english, ' '), category) AS product_category_name_english,
    product_name_lenght AS product_name_length,
    product_description_lenght AS product_description_length,
    product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm,
    ifnull(volume, 0) AS product_volume_cm3,
    CASE WHEN product_weight_g < 500 THEN 'Light' WHEN product_weight_g < 5000 THEN 'Medium'
        WHEN product_weight_g >= 5000 THEN 'Heavy' ELSE 'Unknown' END AS product_weight_band,
    CASE WHEN volume < 1000 THEN 'Small' WHEN volume < 10000 THEN 'Medium'
        WHEN volume >= 10000 THEN 'Large' ELSE 'Unknown' END AS product_size_band
FROM (
    SELECT *, product_length_cm::DECIMAL(20, 2) * product_height_cm * product_width_cm AS volume
    FROM (
        FROM raw_products
        UNION ALL BY NAME FROM product_updates
        UNION ALL BY NAME FROM product_snapshots
    )
) p
LEFT JOIN raw_category_translation t (original, english) ON t.original = p.product_category_name
