SELECT row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, seller_id) AS position,
    seller_id, seller_state, seller_region, COLUMNS('_segment$'), order_count, total_revenue,
    avg_review_score, late_delivery_rate, revenue_rank
FROM mart_seller_scorecard
QUALIFY position <= 10
