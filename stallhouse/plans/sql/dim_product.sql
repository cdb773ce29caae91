SELECT *,
    ifnull((SELECT min(purchase_date) FROM sold_items i WHERE i.product_id = p.product_id),
        DATE '2016-01-01') AS valid_from,
    DATE '9999-12-31' AS valid_to,
    true AS is_current,
    md5(concat_ws('|', product_category_name_english, product_weight_band, product_size_band))
        AS record_hash
FROM stg_products p
WHERE product_id IS NOT NULL
QUALIFY count() OVER (PARTITION BY product_id) = 1
