-- uses: known_at_latest AS known, forecast
SELECT
    'sales_quarantine' AS output_name,
    1 AS attempt,
    count(*) - (SELECT count(*) FROM sales) AS row_count,
    0::DOUBLE AS value_sum
FROM weekly_sellout
UNION ALL
SELECT 'seasonality', 1, count(*), coalesce(sum(qty), 0) FROM known_filled
UNION ALL
SELECT 'weekly_profile', 2, count(*), coalesce(sum(qty_mean), 0)
FROM (SELECT avg(qty) AS qty_mean FROM known_filled GROUP BY a, iso_week)
UNION ALL
SELECT 'seasonal_forecast', 2, count(*), coalesce(sum(fcst_time_series), 0) FROM forecast
