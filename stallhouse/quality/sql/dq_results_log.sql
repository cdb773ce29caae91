SELECT table_name, check_name, if(failed_rows > 0, 'FAIL', 'PASS') AS check_status, failed_rows
FROM (
    SELECT 'stg_orders' AS table_name,
        count() FILTER (order_purchase_timestamp > order_delivered_customer_date)
            AS invalid_delivery_date_count
    FROM stg_orders
    UNION ALL BY NAME
    SELECT 'stg_order_items' AS table_name,
        count() - count() FILTER (price >= 0) AS invalid_price_count,
        count() - count() FILTER (freight_value >= 0) AS invalid_freight_count
    FROM stg_order_items
    UNION ALL BY NAME
    SELECT 'stg_products' AS table_name,
        count() FILTER (product_category_name_english = 'unknown') AS unknown_product_category_count
    FROM stg_products
    UNION ALL BY NAME
    SELECT 'fact_order_item' AS table_name,
        count() - count(customer_id) AS missing_customer_sk,
        count() - count(product_id) AS missing_product_sk,
        count() - count(seller_id) AS missing_seller_sk,
        count() - count(order_status) AS missing_order_status_sk,
        count() FILTER (price < 0 OR freight_value < 0) AS invalid_revenue_rows
    FROM fact_order_item
    UNION ALL BY NAME
    SELECT 'fact_payment' AS table_name,
        count() - count(customer_id) AS missing_customer_sk,
        count() - count(payment_type) AS missing_payment_type_sk,
        count() - count() FILTER (payment_value >= 0) AS invalid_payment_value_count
    FROM fact_payment
    UNION ALL BY NAME
    SELECT 'fact_review' AS table_name, count() - count(customer_id) AS missing_customer_sk
    FROM fact_review
    UNION ALL BY NAME
    SELECT 'fact_delivery' AS table_name, count() - count(customer_id) AS missing_customer_sk
    FROM fact_delivery
) UNPIVOT (failed_rows FOR check_name IN (COLUMNS(* EXCLUDE (table_name))))
