-- uses: known_at_latest AS known, forecast
WITH judged AS (
    SELECT s, CASE
        WHEN bool_or(recent_profile = 0) THEN 'zero_recent_profile'
        WHEN bool_or(fcst <= 0) THEN 'not_positive'
        WHEN bool_or(hundredths IS NULL) THEN 'missing_profile'
        WHEN bool_or(profile_qty <= 0) THEN 'zero_profile'
        ELSE 'fine'
    END AS verdict
    FROM forecast
    WHERE horizon > 0 AND iso_week <= 52
    GROUP BY s
)
SELECT unnest(series.s), coalesce(verdict, 'no_recent_rows') AS reason, last_yearweek
FROM (SELECT s, max(yearweek) AS last_yearweek FROM sales GROUP BY s) AS series
LEFT JOIN judged ON judged.s IS NOT DISTINCT FROM series.s
WHERE reason <> 'fine'
