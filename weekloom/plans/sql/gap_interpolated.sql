-- uses: reports
SELECT
    s.*,
    w.yearweek,
    CASE WHEN w.t = r.t THEN qty ELSE (qty * (next_t - w.t) + next_qty * (w.t - r.t)) / (next_t - r.t) END AS qty,
    w.t > r.t AS is_filled
FROM (SELECT *, unnest(range(t, coalesce(next_t, t + 1))) AS covered FROM reports) AS r
JOIN iso_weeks AS w ON w.t = covered
WHERE w.iso_week <= 52
