SELECT seller_id, seller_city, seller_state, seller_region, seller_performance_segment,
    sold.* EXCLUDE (seller_id), served.* EXCLUDE (seller_id),
    rank() OVER (ORDER BY total_revenue DESC NULLS FIRST) AS revenue_rank,
    CASE
        WHEN total_revenue >= 50000 AND ifnull(late_delivery_rate <= 0.15, true)
            AND ifnull(avg_review_score >= 4, true) THEN 'Excellent'
        WHEN total_revenue >= 10000 AND ifnull(avg_review_score >= 3.5, true) THEN 'Good'
        WHEN late_delivery_rate > 0.3 OR avg_review_score < 3 THEN 'Needs Attention'
        ELSE 'Standard'
    END AS seller_scorecard_segment
FROM dim_seller
LEFT JOIN (
    SELECT seller_id,
        count(DISTINCT order_id) AS order_count,
        count() AS order_item_count,
        count(DISTINCT product_id) AS product_count,
        count(DISTINCT customer_id) AS customer_count,
        sum(price) AS total_revenue,
        sum(freight_value) AS total_freight_value,
        sum(item_total_value) AS total_item_value,
        round((sum(price) * 1000)::BIGINT // count(price) * 0.001, 2) AS avg_item_price,
        round((sum(freight_value) * 1000)::BIGINT // count(freight_value) * 0.001, 2)
            AS avg_freight_value
    FROM valid_sales
    GROUP BY seller_id
) sold USING (seller_id)
LEFT JOIN (
    SELECT seller_id,
        round((sum(delivery_days) * 1000)::BIGINT // count(delivery_days) * 0.001, 2)
            AS avg_delivery_days,
        round((sum(delay_days) * 1000)::BIGINT // count(delay_days) * 0.001, 2) AS avg_delay_days,
        round((count() FILTER (is_late_delivery) * 100000)::BIGINT
            // nullif(count(DISTINCT d.order_id), 0) * 0.00001, 4) AS late_delivery_rate,
        round((sum(review_score) * 1000)::BIGINT // count(review_score) * 0.001, 2)
            AS avg_review_score,
        round((count() FILTER (review_score < 3) * 100000)::BIGINT
            // nullif(count(DISTINCT review_id), 0) * 0.00001, 4) AS negative_review_rate,
        count(DISTINCT review_id) AS review_count
    FROM (SELECT seller_id, order_id FROM fact_order_item GROUP BY ALL)
    LEFT JOIN fact_delivery d USING (order_id)
    LEFT JOIN fact_review USING (order_id)
    GROUP BY seller_id
) served USING (seller_id)
