SELECT g.* REPLACE (cleaned AS geolocation_city)
FROM (
    SELECT geolocation_zip_code_prefix,
        min(geolocation_city) AS geolocation_city,
        upper(trim(min(geolocation_state), ' ')) AS geolocation_state,
        mean(geolocation_lat) AS avg_latitude,
        mean(geolocation_lng) AS avg_longitude,
        count() AS raw_geolocation_records
    FROM raw_geolocation
    GROUP BY ALL
) g
LEFT JOIN city_spellings ON written = g.geolocation_city
