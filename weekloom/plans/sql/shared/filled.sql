-- uses: iso_weeks
-- The table `history` with zeros for the missing weeks of each series, and without week 53.
SELECT span.s, span.a, span.g, w.*, coalesce(history.qty, 0) AS qty, history.qty IS NULL AS is_filled
FROM (SELECT s, a, g, unnest(generate_series(min(t), max(t))) AS t FROM history GROUP BY s, a, g) AS span
JOIN iso_weeks AS w ON w.t = span.t
LEFT JOIN history ON history.s IS NOT DISTINCT FROM span.s AND history.t = span.t
WHERE w.iso_week <= 52
