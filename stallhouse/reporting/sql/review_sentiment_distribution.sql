SELECT review_sentiment, count() AS review_count FROM stg_reviews GROUP BY ALL
