FROM stg_customers
WHERE customer_id IS NOT NULL
QUALIFY count() OVER (PARTITION BY customer_id) = 1
