-- uses: known_at_latest
SELECT * FROM (SELECT * REPLACE (unnest(generate_series(origin - 16, origin - 4)) AS origin) FROM known_at_latest)
WHERE t <= origin
