-- uses: new_records
SELECT * FROM plan_records UNION ALL SELECT * EXCLUDE (change_id) FROM new_records
