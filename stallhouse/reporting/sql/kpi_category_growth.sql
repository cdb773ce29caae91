WITH months AS (
    SELECT year, month, product_category_name_english AS category, sum(total_revenue) AS revenue
    FROM mart_sales_performance
    WHERE year IS NOT NULL
    GROUP BY ALL
)
SELECT m.year, m.month, m.category AS product_category_name_english, m.revenue AS total_revenue,
    sum(e.revenue) FILTER (e.year = m.year AND e.month <= m.month) AS year_to_date_revenue,
    m.revenue / nullif(sum(e.revenue) FILTER (
        make_date(e.year, e.month, 1) + INTERVAL 1 MONTH = make_date(m.year, m.month, 1)
    ), 0) - 1 AS growth_on_last_month,
    m.revenue / nullif(sum(e.revenue) FILTER (e.year = m.year - 1 AND e.month = m.month), 0) - 1
        AS growth_on_last_year
FROM months m
JOIN months e ON e.category IS NOT DISTINCT FROM m.category
GROUP BY 1, 2, 3, 4
