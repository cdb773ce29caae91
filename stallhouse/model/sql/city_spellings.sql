-- Each city as written and as cleaned: a character is a capital unless it continues a word.
SELECT written, coalesce(array_to_string([
    if(i > 1 AND regexp_matches(bare[i - 1], '[\pL\p{Nd}]'), lower(bare[i]), upper(bare[i]))
    FOR i IN generate_series(1, length(bare))
], ''), '') AS cleaned
FROM (
    SELECT written, trim(written, ' ') AS bare
    FROM (
        SELECT customer_city AS written FROM raw_customers
        UNION SELECT seller_city FROM raw_sellers
        UNION SELECT geolocation_city FROM raw_geolocation
    )
)
