SELECT row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, seller_id) AS position,
    seller_id, seller_state, seller_region, seller_scorecard_segment, order_count, total_revenue,
    avg_review_score, COLUMNS('_rate$')
FROM mart_seller_scorecard
WHERE seller_scorecard_segment = 'Needs Attention'
QUALIFY position <= 20
