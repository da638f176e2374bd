SELECT
    COLUMNS('^(idx|item_name|.*_seg.)$'),
    coalesce(COLUMNS('^(yearweek|iso_.*|qty|ma|.*seasonality|.*fcst)$'), 0)
FROM plan_records
