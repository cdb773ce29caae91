SELECT table_name, row_count, (row_count * len(filled) - list_sum(filled))::BIGINT AS null_cells
FROM (
    SELECT 'stg_customers', n, list_value(*COLUMNS(* EXCLUDE (n)))
    FROM (SELECT count() AS n, count(COLUMNS(*)) FROM stg_customers)
    UNION ALL SELECT 'stg_products', n, list_value(*COLUMNS(* EXCLUDE (n)))
    FROM (SELECT count() AS n, count(COLUMNS(*)) FROM stg_products)
    UNION ALL SELECT 'stg_sellers', n, list_value(*COLUMNS(* EXCLUDE (n)))
    FROM (SELECT count() AS n, count(COLUMNS(*)) FROM stg_sellers)
    UNION ALL SELECT 'stg_orders', n, list_value(*COLUMNS(* EXCLUDE (n)))
    FROM (SELECT count() AS n, count(COLUMNS(*)) FROM stg_orders)
    UNION ALL SELECT 'stg_order_items', n, list_value(*COLUMNS(* EXCLUDE (n)))
    FROM (SELECT count() AS n, count(COLUMNS(*)) FROM stg_order_items)
    UNION ALL SELECT 'stg_payments', n, list_value(*COLUMNS(* EXCLUDE (n)))
    FROM (SELECT count() AS n, count(COLUMNS(*)) FROM stg_payments)
    UNION ALL SELECT 'stg_reviews', n, list_value(*COLUMNS(* EXCLUDE (n)))
    FROM (SELECT count() AS n, count(COLUMNS(*)) FROM stg_reviews)
    UNION ALL SELECT 'stg_geolocation', n, list_value(*COLUMNS(* EXCLUDE (n)))
    FROM (SELECT count() AS n, count(COLUMNS(*)) FROM stg_geolocation)
) AS counts (table_name, row_count, filled)
