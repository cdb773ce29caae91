SELECT review_id, order_id,
    strftime(review_creation_date, '%Y%m%d')::INT AS review_creation_date_sk,
    strftime(review_answer_timestamp, '%Y%m%d')::INT AS review_answer_date_sk,
    order_purchase_date_sk, customer_id, order_status, review_score, review_sentiment,
    has_review_comment, review_response_days
FROM stg_reviews
LEFT JOIN fact_delivery USING (order_id)
WHERE review_id IS NOT NULL AND order_id IS NOT NULL
