SELECT lookup_id, asked_idx AS idx, field || '2' AS field_key, field_value, field_value IS NULL AS is_null
FROM (
    SELECT lookup_id, asked.idx AS asked_idx, COLUMNS(r.*)::VARCHAR
    FROM record_lookups AS asked JOIN plan_records AS r ON r.idx = asked.idx
    WHERE kind = 'key'
) UNPIVOT INCLUDE NULLS (field_value FOR field IN (COLUMNS(* EXCLUDE (lookup_id, asked_idx))))
