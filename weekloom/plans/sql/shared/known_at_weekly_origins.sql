-- uses: known_at_latest
SELECT * FROM (SELECT * REPLACE (unnest(range(origin - 13, origin)) AS origin) FROM known_at_latest) WHERE t <= origin
