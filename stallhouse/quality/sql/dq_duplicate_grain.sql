SELECT table_name, parts[1] AS key_1, parts[2] AS key_2, count() AS duplicate_count,
    count(DISTINCT content) AS variant_count
FROM staged_keys
WHERE list_count(parts) = len(parts)
GROUP BY ALL
HAVING duplicate_count > 1
