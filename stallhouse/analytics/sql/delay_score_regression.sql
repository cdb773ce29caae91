SELECT customer_region, count() AS order_count,
    mean(y) FILTER (is_late_delivery) AS avg_score_late,
    mean(y) FILTER (NOT is_late_delivery) AS avg_score_on_time,
    if(count(DISTINCT delay_days) > 1, regr_slope(y, delay_days), NULL) AS slope,
    if(count(DISTINCT delay_days) > 1, regr_intercept(y, delay_days), NULL) AS intercept,
    if(count(DISTINCT delay_days) > 1 AND count(DISTINCT y) > 1, corr(y, delay_days), NULL)
        AS correlation
FROM fact_delivery
JOIN (SELECT order_id, mean(review_score) AS y FROM fact_review GROUP BY ALL) USING (order_id)
LEFT JOIN dim_customer USING (customer_id)
WHERE delay_days + y IS NOT NULL
GROUP BY ALL
