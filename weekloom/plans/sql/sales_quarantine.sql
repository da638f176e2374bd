-- uses: checked_sales
SELECT
    * EXCLUDE (message_id, sent_at, w, quantity),
    CASE
        WHEN yearweek IS NULL THEN 'missing_yearweek'
        WHEN NOT regexp_full_match(yearweek, '[0-9]{6}') THEN 'malformed_yearweek'
        WHEN w IS NULL THEN 'impossible_week'
        WHEN qty IS NULL OR regexp_full_match(qty, ' *') THEN 'missing_qty'
        WHEN quantity IS NULL THEN 'malformed_qty'
    END AS reason
FROM checked_sales
WHERE message_id IS NULL AND reason IS NOT NULL
