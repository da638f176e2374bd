-- uses: known_after_corrections AS known, forecast
SELECT
    s.*,
    yearweek,
    max(fcst_time_series) FILTER (run = 'issued') AS old_fcst,
    max(fcst_time_series) FILTER (run = 'revised') AS new_fcst
FROM forecast
WHERE horizon > 0
GROUP BY s, yearweek
