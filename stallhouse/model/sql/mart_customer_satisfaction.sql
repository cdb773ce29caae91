SELECT year(created) AS year, month(created) AS month, monthname(created) AS month_name,
    customer_state, customer_region, review_sentiment,
    count(DISTINCT review_id) AS review_count,
    count(DISTINCT order_id) AS reviewed_order_count,
    round((sum(review_score) * 1000)::BIGINT // count(review_score) * 0.001, 2) AS avg_review_score,
    count() FILTER (review_score > 3) AS positive_review_count,
    count() FILTER (review_score = 3) AS neutral_review_count,
    count() FILTER (review_score < 3) AS negative_review_count,
    round((positive_review_count * 100000)::BIGINT // review_count * 0.00001, 4)
        AS positive_review_rate,
    round((negative_review_count * 100000)::BIGINT // review_count * 0.00001, 4)
        AS negative_review_rate,
    count() FILTER (has_review_comment) AS review_with_comment_count,
    round((sum(review_response_days) * 1000)::BIGINT // count(review_response_days) * 0.001, 2)
        AS avg_review_response_days,
    round((sum(delivery_days) * 1000)::BIGINT // count(delivery_days) * 0.001, 2)
        AS avg_delivery_days,
    round((sum(delay_days) * 1000)::BIGINT // count(delay_days) * 0.001, 2) AS avg_delay_days,
    round((count() FILTER (is_late_delivery) * 100000)::BIGINT // reviewed_order_count * 0.00001, 4)
        AS late_delivery_rate_for_reviewed_orders
FROM (SELECT *, strptime(review_creation_date_sk::TEXT, '%Y%m%d') AS created FROM fact_review)
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN fact_delivery USING (order_id)
GROUP BY 1, 2, 3, 4, 5, 6
