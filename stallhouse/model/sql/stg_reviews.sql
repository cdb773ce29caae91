SELECT * EXCLUDE (waited),
    date(review_creation_date) AS review_creation_date_only,
    date(review_answer_timestamp) AS review_answer_date_only,
    ifnull(replace(review_comment_message, ' ', '') <> '', false) AS has_review_comment,
    CASE WHEN review_score >= 4 THEN 'Positive' WHEN review_score = 3 THEN 'Neutral'
        WHEN review_score <= 2 THEN 'Negative' ELSE 'Unknown' END AS review_sentiment,
    sign(waited) * ((abs(waited) + 432000000) // 864000000) * 0.01 AS review_response_days
FROM (
    SELECT *, epoch_us(review_answer_timestamp) - epoch_us(review_creation_date) AS waited
    FROM raw_reviews
)
