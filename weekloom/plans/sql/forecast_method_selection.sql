-- uses: known_at_backtest AS known, scored_forecast
WITH tested AS (
    SELECT a, count(*) AS size, sum(abs(actual_qty - fcst)) - sum(abs(actual_qty - fcst_time_series)) AS gain
    FROM scored_forecast
    WHERE run = 'replay'
    GROUP BY a
)
SELECT
    s.*,
    yearweek,
    coalesce(size, 0) AS tested_rows,
    CASE WHEN gain > 0.000001 THEN 'seasonal' ELSE 'flat' END AS chosen_method,
    CASE WHEN gain > 0.000001 THEN fcst_time_series ELSE fcst END AS chosen_fcst
FROM forecast LEFT JOIN tested ON tested.a IS NOT DISTINCT FROM forecast.a
WHERE run = 'issued' AND horizon > 0
