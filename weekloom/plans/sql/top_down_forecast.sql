-- uses: known_at_latest AS known
WITH weights AS (
    SELECT s, g, origin, sum(qty) AS weight FROM known WHERE t > origin - 13 GROUP BY ALL HAVING weight > 0
), shares AS (
    SELECT s, g, weight / sum(weight) OVER (PARTITION BY g) AS share, unnest(range(origin + 1, origin + 5)) AS t
    FROM weights
)
SELECT s.*, w.yearweek, share, coalesce(earlier.qty, 0) AS group_fcst, share * group_fcst AS fcst
FROM shares
JOIN iso_weeks AS w USING (t)
LEFT JOIN (SELECT g, yearweek, sum(qty) AS qty FROM known GROUP BY ALL) AS earlier
    ON earlier.g IS NOT DISTINCT FROM shares.g AND earlier.yearweek = (w.iso_year - 1) * 100 + least(w.iso_week, 52)
