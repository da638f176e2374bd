-- uses: known_at_latest AS known, known_filled
SELECT s.*, horizon::INT AS horizon, yearweek, recent_rows, fcst
FROM (
    SELECT s, origin, count(*) AS recent_rows, avg(qty) AS fcst, unnest(generate_series(1, 13)) AS horizon
    FROM known_filled
    WHERE t > origin - 4
    GROUP BY s, origin
)
JOIN iso_weeks ON t = origin + horizon
