SELECT product_id, d.product_category_name_english,
    unnest(if(update_id IS NULL, d.attributes, u.attributes)),
    valid_from, record_hash,
    update_id IS NOT NULL AND u.attributes IS DISTINCT FROM d.attributes AS was_corrected
FROM (
    SELECT *, struct_pack(product_name_length, product_description_length, product_photos_qty)
        AS attributes
    FROM dim_product
) d
LEFT JOIN (
    SELECT *, struct_pack(product_name_length, product_description_length, product_photos_qty)
        AS attributes
    FROM cleaned_product_records
    WHERE update_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY change_date DESC, update_id DESC) = 1
) u USING (product_id)
