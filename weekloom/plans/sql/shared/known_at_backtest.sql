-- uses: known_at_latest
SELECT * FROM known_at_latest
UNION ALL
SELECT * REPLACE ('replay' AS run, origin - 4 AS origin) FROM known_at_latest AS k WHERE t <= k.origin - 4
