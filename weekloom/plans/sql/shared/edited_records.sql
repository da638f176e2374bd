-- uses: updated_records, deletes, new_records
SELECT * EXCLUDE (change_id), CASE WHEN change_id IS NULL THEN 'none' ELSE 'update' END AS last_op
FROM updated_records ANTI JOIN deletes USING (idx)
UNION ALL
SELECT * EXCLUDE (change_id), 'insert' FROM new_records
