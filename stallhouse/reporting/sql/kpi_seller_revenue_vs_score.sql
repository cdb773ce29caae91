SELECT seller_id, total_revenue, avg_review_score, review_count, seller_scorecard_segment
FROM mart_seller_scorecard
WHERE total_revenue + avg_review_score IS NOT NULL
