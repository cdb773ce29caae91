WITH majorities AS (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix, state AS likely_state,
        count() / sum(count()) OVER (PARTITION BY geolocation_zip_code_prefix) AS point_share
    FROM raw_geolocation
    JOIN state_regions ON state = upper(trim(geolocation_state, ' '))
    GROUP BY 1, 2
    QUALIFY point_share > 0.5
), parties (party, party_id, zip_code_prefix, state) AS (
    SELECT 'customer', customer_id, customer_zip_code_prefix, customer_state FROM dim_customer
    UNION ALL SELECT 'seller', seller_id, seller_zip_code_prefix, seller_state FROM dim_seller
)
SELECT party, party_id, zip_code_prefix, state, likely_state, point_share
FROM parties
JOIN majorities USING (zip_code_prefix)
WHERE state IS DISTINCT FROM likely_state
