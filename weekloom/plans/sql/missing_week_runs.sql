-- uses: reports
SELECT
    s.*,
    first_week.yearweek AS from_yearweek,
    last_week.yearweek AS to_yearweek,
    next_t - reports.t - 1 AS weeks_missing,
    qty AS qty_before,
    next_qty AS qty_after
FROM reports
JOIN iso_weeks AS first_week ON first_week.t = reports.t + 1
JOIN iso_weeks AS last_week ON last_week.t = next_t - 1
WHERE weeks_missing > 0
