SELECT table_name, if(name = 'unique', name, 'not_null:' || name) AS constraint_name, violating_rows,
    sum(violating_rows) OVER () = 0 AS can_publish
FROM (
    SELECT 'stg_customers' AS table_name,
        count() - count(COLUMNS(['customer_id']))
    FROM stg_customers
    UNION ALL BY NAME
    SELECT 'stg_products' AS table_name,
        count() - count(COLUMNS(['product_id']))
    FROM stg_products
    UNION ALL BY NAME
    SELECT 'stg_sellers' AS table_name,
        count() - count(COLUMNS(['seller_id']))
    FROM stg_sellers
    UNION ALL BY NAME
    SELECT 'stg_orders' AS table_name,
        count() - count(COLUMNS(['order_id', 'order_status']))
    FROM stg_orders
    UNION ALL BY NAME
    SELECT 'stg_order_items' AS table_name,
        count() - count(COLUMNS(['order_id', 'order_item_id']))
    FROM stg_order_items
    UNION ALL BY NAME
    SELECT 'stg_payments' AS table_name,
        count() - count(COLUMNS(['order_id', 'payment_sequential']))
    FROM stg_payments
    UNION ALL BY NAME
    SELECT 'stg_reviews' AS table_name,
        count() - count(COLUMNS(['review_id', 'order_id']))
    FROM stg_reviews
    UNION ALL BY NAME
    SELECT table_name, ifnull(sum(duplicate_count), 0)::BIGINT AS "unique"
    FROM unnest(['stg_customers', 'stg_products', 'stg_sellers', 'stg_orders', 'stg_order_items',
        'stg_payments']) AS keyed (table_name)
    LEFT JOIN dq_duplicate_grain USING (table_name)
    GROUP BY ALL
) UNPIVOT (violating_rows FOR name IN (COLUMNS(* EXCLUDE (table_name))))
