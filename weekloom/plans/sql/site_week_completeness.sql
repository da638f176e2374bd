-- uses: reports
SELECT
    span.s.region_seg1,
    span.s.region_seg3,
    w.yearweek,
    count(*) AS open_series,
    count(reports.t) AS reporting_series,
    reporting_series / open_series AS completeness
FROM (SELECT s, unnest(generate_series(min(t), max(t))) AS t FROM sales GROUP BY s) AS span
JOIN iso_weeks AS w ON w.t = span.t
LEFT JOIN reports ON reports.s IS NOT DISTINCT FROM span.s AND reports.t = span.t
GROUP BY 1, 2, 3
