SELECT DISTINCT * EXCLUDE (update_id, change_date) RENAME (category AS product_category_name)
FROM cleaned_product_records
WHERE update_id IS NULL
