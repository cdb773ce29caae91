SELECT strftime(d, '%Y%m%d')::INT AS date_sk, d AS full_date, year(d) AS year, quarter(d) AS quarter,
    month(d) AS month, rpad(monthname(d), 9, ' ') AS month_name, day(d) AS day,
    isodow(d) AS day_of_week, rpad(dayname(d), 9, ' ') AS weekday_name, isodow(d) > 5 AS is_weekend
FROM (
    SELECT date(unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
        order_delivered_customer_date, order_estimated_delivery_date])) AS d
    FROM raw_orders
    UNION SELECT date(shipping_limit_date) FROM raw_order_items
    UNION SELECT date(unnest([review_creation_date, review_answer_timestamp])) FROM raw_reviews
)
WHERE d IS NOT NULL
