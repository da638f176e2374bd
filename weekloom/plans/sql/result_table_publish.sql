-- uses: totals, indexed, known_at_latest AS known, forecast
WITH smoothed AS (
    SELECT s, yearweek, avg(qty) OVER (PARTITION BY s ORDER BY n ROWS 3 PRECEDING) AS ma FROM totals
)
SELECT
    a.*, i.s.product_seg3, i.yearweek, iso_year, iso_week, qty, ma, seasonality,
    0::DOUBLE AS fcst,
    floor(100 * (sum(qty) OVER same_week / count(*) OVER same_week) + 0.5) / 100 AS new_seasonality,
    0::DOUBLE AS new_fcst
FROM indexed AS i JOIN smoothed ON smoothed.s IS NOT DISTINCT FROM i.s AND smoothed.yearweek = i.yearweek
WINDOW same_week AS (PARTITION BY a, iso_week)
UNION ALL
SELECT a.*, s.product_seg3, yearweek, iso_year, iso_week, 0, fcst, 0, fcst, profile_qty, fcst_time_series
FROM forecast
WHERE horizon > 0
