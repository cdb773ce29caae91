-- Every row of the keyed staging tables: its key's parts as text, and all of it as JSON.
SELECT 'stg_customers' AS table_name, [customer_id] AS parts, to_json(t) AS content FROM stg_customers t
UNION ALL SELECT 'stg_products', [product_id], to_json(t) FROM stg_products t
UNION ALL SELECT 'stg_sellers', [seller_id], to_json(t) FROM stg_sellers t
UNION ALL SELECT 'stg_orders', [order_id], to_json(t) FROM stg_orders t
UNION ALL SELECT 'stg_order_items', [order_id, order_item_id::TEXT], to_json(t) FROM stg_order_items t
UNION ALL SELECT 'stg_payments', [order_id, payment_sequential::TEXT], to_json(t) FROM stg_payments t
UNION ALL SELECT 'stg_reviews', [review_id, order_id], to_json(t) FROM stg_reviews t
