-- uses: iso_weeks
-- The table `known` holds the sales visible to each run and origin; each is filled on its own.
SELECT span.run, span.origin, span.s, span.a, w.*, coalesce(known.qty, 0) AS qty
FROM (
    SELECT run, origin, s, a, unnest(generate_series(min(t), max(t))) AS t FROM known GROUP BY run, origin, s, a
) AS span
JOIN iso_weeks AS w ON w.t = span.t
LEFT JOIN known
    ON known.run = span.run AND known.origin = span.origin AND known.s IS NOT DISTINCT FROM span.s AND known.t = span.t
WHERE w.iso_week <= 52
