-- uses: known_filled
-- The recent rows (horizon up to 0) and future rows of every run and origin.
WITH profile AS (
    SELECT run, origin, a, iso_week, floor(100 * (sum(qty) / count(*)) + 0.5) AS hundredths
    FROM known_filled
    GROUP BY ALL
), recent AS (
    SELECT run, origin, s, a, t, qty, 0::DOUBLE AS fcst FROM known_filled WHERE t > origin - 4
), future AS (
    SELECT run, origin, s, a, unnest(generate_series(origin + 1, origin + 4)) AS t, 0::DOUBLE AS qty, avg(qty) AS fcst
    FROM recent
    GROUP BY run, origin, s, a
), profiled AS (
    SELECT r.*, w.* EXCLUDE (t), (r.t - r.origin)::INT AS horizon, p.hundredths
    FROM (SELECT * FROM recent UNION ALL SELECT * FROM future) AS r
    JOIN iso_weeks AS w ON w.t = r.t
    LEFT JOIN profile AS p
        ON p.run = r.run AND p.origin = r.origin AND p.a IS NOT DISTINCT FROM r.a AND p.iso_week = w.iso_week
)
SELECT
    *,
    coalesce(hundredths, 0) / 100 AS profile_qty,
    avg(hundredths) FILTER (horizon <= 0) OVER (PARTITION BY run, origin, s) / 100 AS recent_profile,
    coalesce(fcst * profile_qty / nullif(recent_profile, 0), 0) AS fcst_time_series
FROM profiled
