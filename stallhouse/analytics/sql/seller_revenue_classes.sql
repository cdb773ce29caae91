WITH running AS (
    SELECT seller_id, total_revenue, sum(total_revenue) OVER () AS whole,
        ifnull(sum(total_revenue) OVER (
            ORDER BY total_revenue DESC RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
        ), 0) AS larger
    FROM mart_seller_scorecard
    WHERE total_revenue IS NOT NULL
)
SELECT seller_id, total_revenue,
    total_revenue / nullif(whole, 0) AS revenue_share,
    larger / nullif(whole, 0) AS share_of_larger_sellers,
    if(5 * larger < 4 * whole, 'A', if(20 * larger < 19 * whole, 'B', 'C')) AS revenue_class
FROM running
