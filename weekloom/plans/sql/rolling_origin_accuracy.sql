-- uses: known_at_past_origins AS known, scored_forecast
SELECT
    issued.yearweek AS origin_yearweek,
    s.product_seg2,
    horizon,
    count(*) AS series_count,
    sum(actual_qty) AS actual_qty,
    sum(abs(actual_qty - fcst)) AS flat_error,
    sum(abs(actual_qty - fcst_time_series)) AS seasonal_error
FROM scored_forecast JOIN iso_weeks AS issued ON issued.t = origin
GROUP BY ALL
