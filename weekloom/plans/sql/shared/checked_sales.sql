-- uses: iso_weeks
-- Every history row and feed message, with its ISO week and its quantity where they are valid.
SELECT
    raw.*,
    CASE WHEN w.iso_year BETWEEN 1900 AND 2099 THEN w END AS w,
    CASE
        WHEN regexp_full_match(raw.qty, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(raw.qty AS DOUBLE))
        THEN TRY_CAST(raw.qty AS DOUBLE)
    END AS quantity
FROM (SELECT * FROM weekly_sellout UNION ALL BY NAME SELECT DISTINCT * FROM sellout_feed) AS raw
LEFT JOIN iso_weeks AS w ON raw.yearweek = w.yearweek::VARCHAR
