-- uses: changes
-- The stored records, each in the state of its last update; change_id is null if it has none.
SELECT * EXCLUDE (changed_at, op)
FROM (
    SELECT * FROM plan_records
    UNION ALL BY NAME
    SELECT * FROM changes WHERE op = 'update' AND idx IN (SELECT idx FROM plan_records)
)
QUALIFY row_number() OVER (PARTITION BY idx ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
