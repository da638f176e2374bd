-- uses: updated_records
SELECT * EXCLUDE (change_id) FROM updated_records
