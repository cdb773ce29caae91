WITH buyers AS (
    SELECT customer_unique_id,
        strptime(max(order_purchase_date_sk)::VARCHAR, '%Y%m%d')::DATE AS last_purchase_date,
        count(DISTINCT order_id) AS order_count, sum(price) AS total_revenue
    FROM fact_order_item JOIN dim_customer USING (customer_id)
    WHERE NOT has_invalid_price AND NOT has_invalid_freight
        AND order_purchase_date_sk IS NOT NULL AND customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id
)
SELECT customer_unique_id, last_purchase_date,
    (max(last_purchase_date) OVER () - last_purchase_date)::INT AS recency_days,
    order_count, total_revenue,
    (1 + 5 * (rank() OVER (ORDER BY last_purchase_date) - 1) // count() OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count() OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_revenue) - 1) // count() OVER ())::INT AS value_score
FROM buyers
