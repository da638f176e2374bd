-- uses: sales
-- Each reported series-week with the next one.
SELECT s, t, sum(qty) AS qty, lead(t) OVER by_week AS next_t, lead(sum(qty)) OVER by_week AS next_qty
FROM sales
GROUP BY s, t
WINDOW by_week AS (PARTITION BY s ORDER BY t)
