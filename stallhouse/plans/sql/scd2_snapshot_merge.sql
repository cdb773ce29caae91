WITH accepted AS (
    FROM (SELECT DISTINCT * FROM cleaned_catalogue_rows)
    WHERE snapshot_date IS NOT NULL AND product_id IS NOT NULL
    QUALIFY count() OVER (PARTITION BY product_id, snapshot_date, received_date) = 1
), catalogue AS (
    SELECT product_id, product_category_name_english, product_weight_band, product_size_band,
        snapshot_date AS valid_from, 1 AS is_new
    FROM accepted
    QUALIFY received_date = max(received_date) OVER (PARTITION BY product_id, snapshot_date)
), states AS (
    SELECT product_id, product_category_name_english, product_weight_band, product_size_band,
        valid_from,
        md5(concat_ws('|', product_category_name_english, product_weight_band, product_size_band))
            AS record_hash
    FROM (
        FROM dim_product
        UNION ALL BY NAME
        FROM catalogue c
        ANTI JOIN dim_product d ON d.product_id = c.product_id AND c.valid_from < d.valid_from
    )
    QUALIFY row_number() OVER (PARTITION BY product_id, valid_from ORDER BY is_new) = 1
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
