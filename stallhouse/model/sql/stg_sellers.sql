SELECT DISTINCT
    s.* REPLACE (cleaned AS seller_city, upper(trim(s.seller_state, ' ')) AS seller_state),
    ifnull(region, 'Unknown') AS seller_region
FROM raw_sellers s
LEFT JOIN city_spellings ON written = s.seller_city
LEFT JOIN state_regions ON state = upper(trim(s.seller_state, ' '))
