WITH states AS (
    SELECT product_id, product_category_name_english, product_weight_band, product_size_band,
        valid_from,
        md5(concat_ws('|', product_category_name_english, product_weight_band, product_size_band))
            AS record_hash
    FROM (
        FROM dim_product
        UNION ALL BY NAME
        SELECT u.*, change_date AS valid_from
        FROM cleaned_product_records u
        ANTI JOIN dim_product d ON d.product_id = u.product_id AND u.change_date < d.valid_from
        WHERE update_id IS NOT NULL AND u.product_id IS NOT NULL
    )
    QUALIFY row_number() OVER (PARTITION BY product_id, valid_from ORDER BY update_id DESC) = 1
), changes AS (
    FROM states
    QUALIFY record_hash IS DISTINCT FROM
        lag(record_hash) OVER (PARTITION BY product_id ORDER BY valid_from)
)
SELECT * EXCLUDE (record_hash),
    lead(valid_from, 1, DATE '9999-12-31') OVER timeline AS valid_to,
    lead(valid_from) OVER timeline IS NULL AS is_current,
    record_hash
FROM changes
WINDOW timeline AS (PARTITION BY product_id ORDER BY valid_from)
