-- uses: known_at_weekly_origins AS known, scored_forecast
SELECT
    s.*,
    count(*) AS replay_count,
    avg(miss) AS mean_error,
    avg(abs(miss)) AS mean_abs_error,
    coalesce(sum(miss) / nullif(mean_abs_error, 0), 0) AS tracking_signal,
    CASE
        WHEN tracking_signal > 4 + 1e-9 THEN 'too_low'
        WHEN tracking_signal < -4 - 1e-9 THEN 'too_high'
        ELSE 'unbiased'
    END AS verdict
FROM (
    SELECT s, CASE WHEN abs(actual_qty - fcst_time_series) > 1e-9 THEN actual_qty - fcst_time_series ELSE 0 END AS miss
    FROM scored_forecast
    WHERE horizon = 1
)
GROUP BY s
