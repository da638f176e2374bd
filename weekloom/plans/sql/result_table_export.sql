-- uses: edited_records
WITH stages AS (
    SELECT 'stopped' AS stage, * FROM plan_records
    UNION ALL BY NAME
    SELECT 'finished' AS stage, * EXCLUDE (last_op) FROM edited_records
)
SELECT
    stage,
    idx,
    nullif(COLUMNS('^(item_name|.*_seg.)$'), '') AS "\1",
    COLUMNS('^(yearweek|iso_.*|qty|ma|.*seasonality|.*fcst)$')
FROM stages
