-- uses: totals
-- The smoothing unrolled: every later sale leaves nine tenths of a sale's weight.
WITH sold AS (
    SELECT
        s,
        qty,
        n - lag(n, 1, 0) OVER by_week AS wait,
        CASE WHEN row_number() OVER by_week = 1 THEN 1 ELSE 0.1 END
            * pow(0.9, count(*) OVER (PARTITION BY s) - row_number() OVER by_week) AS weight
    FROM totals
    WHERE qty > 0
    WINDOW by_week AS (PARTITION BY s ORDER BY n)
)
SELECT
    s.*,
    count(*)::INT AS sale_count,
    sum(weight * qty) AS sale_size,
    sum(weight * wait) AS sale_interval,
    sale_size / sale_interval AS fcst
FROM sold
GROUP BY s
