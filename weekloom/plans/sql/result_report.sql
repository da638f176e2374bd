-- uses: shown_records
SELECT * EXCLUDE (idx, item_name) FROM shown_records
