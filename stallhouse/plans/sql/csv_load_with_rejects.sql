SELECT * EXCLUDE (v) FROM checked_records
