-- Records other than headers, with their values as text in `v`. A table's columns are written as
-- T for text, M for a moment, and otherwise as the smallest number that is too large for the type.
WITH layouts (target_table, kinds) AS (VALUES
    ('raw_customers', ['T', 'T', '9223372036854775808', 'T', 'T']),
    ('raw_sellers', ['T', '9223372036854775808', 'T', 'T']),
    ('raw_products', ['T', 'T'] || list_resize([]::TEXT[], 7, '99999999.995')),
    ('raw_category_translation', ['T', 'T']),
    ('raw_orders', ['T', 'T', 'T', 'M', 'M', 'M', 'M', 'M']),
    ('raw_order_items', ['T', '2147483648', 'T', 'T', 'M', '9999999999999999.995', '9999999999999999.995']),
    ('raw_payments', ['T', '2147483648', 'T', '2147483648', '9999999999999999.995']),
    ('raw_reviews', ['T', 'T', '2147483648', 'T', 'T', 'M', 'M']),
    ('raw_geolocation', ['9223372036854775808', '1000.0', '1000.0', 'T', 'T'])
), split AS (
    SELECT *, regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS fields,
        [if(f[1] = '"', replace(f[2:-2], '""', '"'), nullif(f, '')) FOR f IN fields] AS v
    FROM landing_records
    LEFT JOIN layouts USING (target_table)
    WHERE record_no <> 1
), bad AS (
    SELECT record_id
    FROM (SELECT record_id, unnest(v) AS text, unnest(kinds) AS kind FROM split)
    WHERE text IS NOT NULL AND kind <> 'T' AND CASE
        WHEN kind = 'M' THEN strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = text
            AND length(text) = 19 AND text >= '0001'
        WHEN contains(kind, '.') THEN regexp_full_match(text, '[+-]?\d+(\.\d+)?')
            AND abs(try_cast(text AS DECIMAL(38, 20))) < kind::DECIMAL(38, 20)
        ELSE regexp_full_match(text, '[+-]?\d+')
            AND try_cast(text AS HUGEINT) BETWEEN -kind::HUGEINT AND kind::HUGEINT - 1
    END IS NOT TRUE
)
SELECT record_id, batch_date, target_table, source_file, record_no, CASE
    WHEN kinds IS NULL THEN 'unknown_table'
    WHEN len(fields) <> len(kinds) OR array_to_string(fields, ',') <> record_text THEN 'malformed'
    WHEN record_id IN (FROM bad) THEN 'bad_value'
END AS reject_reason, v
FROM split
