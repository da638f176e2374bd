-- uses: totals
WITH running AS (
    SELECT *, avg(qty) OVER (PARTITION BY s ORDER BY n ROWS 3 PRECEDING) AS recent_mean
    FROM totals JOIN iso_weeks USING (yearweek)
    QUALIFY n >= 4 AND max(t) OVER (PARTITION BY s) > (SELECT max(t) - 4 FROM history)
), ranked AS (
    SELECT
        r.s,
        horizon,
        arg_max(recent_mean, r.n) AS fcst,
        count(later.qty)::INT AS error_count,
        list(later.qty - recent_mean ORDER BY later.qty - recent_mean NULLS LAST) AS errors
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS horizon FROM running) AS r
    LEFT JOIN totals AS later ON later.s IS NOT DISTINCT FROM r.s AND later.n = r.n + horizon
    GROUP BY ALL
)
SELECT
    s.*,
    horizon,
    fcst,
    error_count,
    CASE WHEN error_count >= 10 THEN fcst + errors[(error_count + 9) // 10] END AS lower_qty,
    CASE WHEN error_count >= 10 THEN fcst + errors[(9 * error_count + 9) // 10] END AS upper_qty
FROM ranked
