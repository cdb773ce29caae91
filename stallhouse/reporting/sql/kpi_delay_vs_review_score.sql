SELECT customer_region, review_sentiment, mean(avg_delay_days) AS avg_delay_days,
    mean(avg_review_score) AS avg_review_score, sum(review_count)::BIGINT AS review_count
FROM mart_customer_satisfaction
GROUP BY ALL
