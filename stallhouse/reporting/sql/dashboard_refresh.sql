FROM (
    SELECT sum(total_revenue) AS total_revenue, sum(total_freight_value) AS total_freight_value,
        sum(order_count)::BIGINT AS total_orders,
        sum(total_revenue) / sum(order_count) AS average_order_value
    FROM mart_sales_performance
) POSITIONAL JOIN (
    SELECT sum(order_count)::BIGINT AS delivery_orders, sum(late_order_count)::BIGINT AS late_orders,
        weighted_avg(late_delivery_rate, order_count) AS late_delivery_rate,
        weighted_avg(on_time_delivery_rate, order_count) AS on_time_delivery_rate,
        weighted_avg(avg_delivery_days, order_count) AS avg_delivery_days
    FROM mart_delivery_performance
) POSITIONAL JOIN (
    SELECT sum(review_count)::BIGINT AS total_reviews,
        sum(negative_review_count) / sum(review_count) AS negative_review_rate,
        sum(positive_review_count) / sum(review_count) AS positive_review_rate,
        mean(avg_review_score) AS avg_review_score
    FROM mart_customer_satisfaction
) POSITIONAL JOIN (
    SELECT count() AS seller_count, sum(total_revenue) AS seller_total_revenue,
        mean(avg_review_score) AS avg_seller_review_score,
        mean(late_delivery_rate) AS avg_seller_late_rate
    FROM mart_seller_scorecard
)
