WITH texts AS (
    SELECT idx AS stored_idx, COLUMNS(*)::VARCHAR FROM plan_records
), maps AS (
    SELECT stored_idx, map_from_entries(list((field || '2', content))) AS details, count_if(content IS NULL) AS nulls
    FROM texts UNPIVOT INCLUDE NULLS (content FOR field IN (COLUMNS(* EXCLUDE (stored_idx))))
    GROUP BY stored_idx
)
SELECT
    lookup_id,
    idx,
    stored_idx IS NOT NULL AS found,
    coalesce(maps.details, MAP {}) AS details,
    coalesce(cardinality(maps.details), 0)::INT AS entry_count,
    coalesce(nulls, 0)::INT AS null_count
FROM record_lookups LEFT JOIN maps ON idx = stored_idx
WHERE kind = 'key'
