-- uses: changes
SELECT
    row_number() OVER (ORDER BY changed_at, change_id) + (SELECT coalesce(max(idx), 0) FROM plan_records) AS idx,
    * EXCLUDE (changed_at, op, idx)
FROM changes
WHERE op = 'insert'
