SELECT b.valid_from AS graded_on,
    a.seller_performance_segment AS from_segment,
    b.seller_performance_segment AS to_segment,
    count() AS seller_count,
    round(sum(b.valid_from - a.valid_from)::BIGINT * 1000 // count() * 0.001, 2) AS avg_days_in_segment
FROM scd2_seller_segment_history a
JOIN scd2_seller_segment_history b ON b.seller_id = a.seller_id AND b.valid_from = a.valid_to
GROUP BY 1, 2, 3
