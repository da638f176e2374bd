-- uses: updated_records, deletes, new_records
SELECT idx AS stored_idx, change_id, * EXCLUDE (idx, change_id) FROM updated_records ANTI JOIN deletes USING (idx)
UNION ALL
SELECT NULL, change_id, * EXCLUDE (idx, change_id) FROM new_records
