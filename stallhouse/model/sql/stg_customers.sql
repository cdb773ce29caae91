SELECT DISTINCT
    c.* REPLACE (cleaned AS customer_city, upper(trim(c.customer_state, ' ')) AS customer_state),
    ifnull(region, 'Unknown') AS customer_region
FROM raw_customers c
LEFT JOIN city_spellings ON written = c.customer_city
LEFT JOIN state_regions ON state = upper(trim(c.customer_state, ' '))
