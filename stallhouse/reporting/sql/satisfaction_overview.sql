SELECT review_sentiment, sum(review_count)::BIGINT AS review_count,
    round((sum(avg_review_score) * 1000)::BIGINT // count(avg_review_score) * 0.001, 2)
        AS avg_review_score,
    round((sum(negative_review_rate) * 100000)::BIGINT // count() * 0.00001, 4)
        AS avg_negative_review_rate,
    round((sum(late_delivery_rate_for_reviewed_orders) * 100000)::BIGINT // count() * 0.00001, 4)
        AS avg_late_delivery_rate
FROM mart_customer_satisfaction
GROUP BY ALL
