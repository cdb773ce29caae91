SELECT DISTINCT order_id, review_id, review_score, order_delivered_customer_date,
    order_estimated_delivery_date
FROM raw_orders
JOIN raw_reviews USING (order_id)
WHERE order_delivered_customer_date > order_estimated_delivery_date
    AND review_score < 3 AND review_id IS NOT NULL
