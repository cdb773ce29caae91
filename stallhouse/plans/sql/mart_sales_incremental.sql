-- The sales mart over the accepted rows, where each key's latest delivered record takes their place.
WITH sent AS (
    SELECT target_table, v, if(target_table = 'raw_order_items', try_cast(v[2] AS INT), 0) AS place
    FROM checked_records
    WHERE reject_reason IS NULL AND v[1] IS NOT NULL AND place IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY target_table, v[1], place ORDER BY batch_date DESC, record_id DESC
    ) = 1
), merged_orders AS (
    FROM (
        SELECT order_id, customer_id, order_purchase_date AS bought, 0 AS is_sent FROM accepted_orders
        UNION ALL
        SELECT v[1], v[2], date(v[4]::TIMESTAMP), 1 FROM sent WHERE target_table = 'raw_orders'
    )
    QUALIFY is_sent = max(is_sent) OVER (PARTITION BY order_id)
), merged_items AS (
    FROM (
        SELECT order_id, order_item_id, product_id, seller_id, price, freight_value, 0 AS is_sent
        FROM accepted_items
        UNION ALL
        SELECT v[1], place, v[3], v[4], v[6]::DECIMAL(18, 2), v[7]::DECIMAL(18, 2), 1
        FROM sent WHERE target_table = 'raw_order_items'
    )
    QUALIFY is_sent = max(is_sent) OVER (PARTITION BY order_id, order_item_id)
), merged_customers AS (
    FROM (
        SELECT customer_id, customer_state, customer_region, 0 AS is_sent FROM dim_customer
        UNION ALL
        SELECT v[1], upper(trim(v[5], ' ')), ifnull(region, 'Unknown'), 1
        FROM sent LEFT JOIN state_regions ON state = upper(trim(v[5], ' '))
        WHERE target_table = 'raw_customers'
    )
    QUALIFY is_sent = max(is_sent) OVER (PARTITION BY customer_id)
), merged_products AS (
    FROM (
        SELECT product_id, product_category_name_english, 0 AS is_sent FROM dim_product
        UNION ALL
        SELECT v[1], coalesce(nullif(trim(english, ' '), ''), nullif(trim(v[2], ' '), ''), 'unknown'), 1
        FROM sent LEFT JOIN raw_category_translation t (original, english) ON original = v[2]
        WHERE target_table = 'raw_products'
    )
    QUALIFY is_sent = max(is_sent) OVER (PARTITION BY product_id)
), merged_sellers AS (
    SELECT seller_id FROM dim_seller UNION SELECT v[1] FROM sent WHERE target_table = 'raw_sellers'
)
SELECT year(bought) AS year, month(bought) AS month, monthname(bought) AS month_name,
    customer_state, customer_region, product_category_name_english,
    count(DISTINCT i.order_id) AS order_count,
    count() AS order_item_count,
    count(DISTINCT c.customer_id) AS customer_count,
    count(DISTINCT p.product_id) AS product_count,
    count(DISTINCT s.seller_id) AS seller_count,
    sum(price) AS total_revenue,
    sum(freight_value) AS total_freight_value,
    total_revenue + total_freight_value AS total_order_item_value,
    round((total_revenue * 1000)::BIGINT // order_item_count * 0.001, 2) AS avg_item_price,
    round((total_freight_value * 1000)::BIGINT // order_item_count * 0.001, 2) AS avg_freight_value,
    round((total_revenue * 1000)::BIGINT // order_count * 0.001, 2) AS average_order_value,
    round((total_freight_value * 10000000)::BIGINT // nullif(total_revenue * 100, 0)::BIGINT * 0.00001, 4)
        AS freight_to_revenue_ratio
FROM merged_items i
LEFT JOIN merged_orders o ON o.order_id = i.order_id
LEFT JOIN merged_customers c ON c.customer_id = o.customer_id
LEFT JOIN merged_products p ON p.product_id = i.product_id
LEFT JOIN merged_sellers s ON s.seller_id = i.seller_id
WHERE price >= 0 AND freight_value >= 0
GROUP BY 1, 2, 3, 4, 5, 6
