-- uses: deletes
SELECT * FROM plan_records ANTI JOIN deletes USING (idx)
