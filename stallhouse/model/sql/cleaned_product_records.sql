-- Products as first listed, without an update_id, and after each edit.
SELECT * EXCLUDE (snapshot_date, received_date)
FROM cleaned_catalogue_rows
WHERE snapshot_date IS NULL
