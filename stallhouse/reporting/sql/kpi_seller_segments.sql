SELECT seller_scorecard_segment, count() AS seller_count, sum(total_revenue) AS seller_total_revenue,
    mean(avg_review_score) AS avg_seller_review_score, mean(late_delivery_rate) AS avg_seller_late_rate
FROM mart_seller_scorecard
GROUP BY ALL
