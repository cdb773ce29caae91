SELECT l.batch_date, l.source_file, l.target_table,
    count(j.record_id) AS rows_read,
    count(j.record_id) FILTER (reject_reason IS NULL) AS rows_loaded,
    count(reject_reason) AS rows_rejected,
    min(l.record_no) FILTER (reject_reason IS NOT NULL) AS first_rejected_record_no
FROM landing_records l
LEFT JOIN checked_records j ON j.record_id = l.record_id
GROUP BY ALL
