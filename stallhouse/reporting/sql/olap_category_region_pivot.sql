SELECT product_category_name_english,
    sum(price) FILTER (customer_region = 'Southeast') AS southeast,
    sum(price) FILTER (customer_region = 'South') AS south,
    sum(price) FILTER (customer_region = 'Central-West') AS central_west,
    sum(price) FILTER (customer_region = 'Northeast') AS northeast,
    sum(price) FILTER (customer_region = 'North') AS north,
    sum(price) FILTER (customer_region = 'Unknown') AS unknown_region,
    sum(price) FILTER (customer_id IS NULL) AS no_customer,
    sum(price) AS total_revenue
FROM valid_sales
GROUP BY ALL
