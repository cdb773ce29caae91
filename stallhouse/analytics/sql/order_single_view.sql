SELECT order_id, customer_unique_id, customer_region, order_status, delivery_performance_status,
    delay_days, item_count,
    (SELECT ifnull(sum(price), 0) FROM valid_sales WHERE order_id = d.order_id) AS valid_revenue,
    (SELECT count() FROM fact_payment WHERE order_id = d.order_id) AS payment_count,
    (SELECT ifnull(sum(greatest(payment_value, 0)), 0) FROM fact_payment WHERE order_id = d.order_id)
        AS paid_value,
    (SELECT count(DISTINCT review_id) FROM fact_review WHERE order_id = d.order_id) AS review_count,
    (SELECT min(review_score) FROM fact_review WHERE order_id = d.order_id) AS lowest_review_score
FROM fact_delivery d
LEFT JOIN dim_customer USING (customer_id)
