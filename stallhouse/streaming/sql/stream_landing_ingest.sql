SELECT batch_date, target_table,
    count() FILTER (reject_reason IS NULL) AS rows_loaded,
    count(reject_reason) AS rows_rejected,
    sum(if(reject_reason IS NULL, len(v) - list_count(v), 0))::BIGINT AS null_fields
FROM checked_records
GROUP BY ALL
