SELECT review_score, review_sentiment, count() AS review_count FROM fact_review GROUP BY ALL
