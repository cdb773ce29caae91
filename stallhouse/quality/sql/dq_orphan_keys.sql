WITH pointers (child, parent, id) AS (
    SELECT 'item', unnest(['order', 'product', 'seller']), unnest([order_id, product_id, seller_id])
    FROM accepted_items
    UNION ALL SELECT 'payment', 'order', order_id FROM fact_payment
    UNION ALL SELECT 'review', 'order', order_id FROM fact_review
    UNION ALL SELECT 'order', 'customer', customer_id FROM accepted_orders
), held (parent, id) AS (
    SELECT 'order', order_id FROM fact_delivery
    UNION SELECT 'product', product_id FROM dim_product
    UNION SELECT 'seller', seller_id FROM dim_seller
    UNION SELECT 'customer', customer_id FROM dim_customer
), received (parent, id) AS (
    SELECT 'order', order_id FROM raw_orders
    UNION SELECT 'product', product_id FROM raw_products
    UNION SELECT 'seller', seller_id FROM raw_sellers
    UNION SELECT 'customer', customer_id FROM raw_customers
)
SELECT child || '_' || parent AS relationship, id AS missing_id, count() AS referring_rows,
    if(received.id IS NULL, 'absent', 'quarantined') AS cause
FROM pointers
ANTI JOIN held USING (parent, id)
LEFT JOIN received USING (parent, id)
WHERE id IS NOT NULL
GROUP BY ALL
