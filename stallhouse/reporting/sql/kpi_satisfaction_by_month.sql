SELECT year, month, sum(review_count)::BIGINT AS total_reviews,
    mean(avg_review_score) AS avg_review_score,
    sum(negative_review_count) / sum(review_count) AS negative_review_rate,
    sum(positive_review_count) / sum(review_count) AS positive_review_rate
FROM mart_customer_satisfaction
GROUP BY ALL
