-- uses: sales AS history, filled
WITH profile AS (
    SELECT a, iso_week, floor(100 * (sum(qty) / count(*)) + 0.5) AS hundredths
    FROM filled
    GROUP BY a, iso_week
    QUALIFY count(*) OVER (PARTITION BY a) = 52
), runs AS (
    SELECT a, (iso_week + 51 - back) % 52 + 1 AS start_week, sum(hundredths) AS hundredths
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM profile)
    GROUP BY ALL
)
SELECT
    a.*,
    first(start_week ORDER BY hundredths DESC, start_week) AS start_week,
    max(hundredths) / 100 AS peak_qty,
    sum(hundredths) / 400 AS year_qty,
    coalesce(peak_qty / nullif(year_qty, 0), 0) AS peak_share
FROM runs
GROUP BY a
