-- uses: sales
WITH sold AS (
    SELECT g, slot, sum(qty) AS qty FROM sales WHERE iso_week <= 52 GROUP BY ALL
), weeks AS (
    SELECT span.g, span.slot, coalesce(sold.qty, 0) AS qty
    FROM (SELECT g, unnest(generate_series(min(slot), max(slot))) AS slot FROM sold GROUP BY g) AS span
    LEFT JOIN sold ON sold.g IS NOT DISTINCT FROM span.g AND sold.slot = span.slot
)
SELECT
    g.*,
    yearweek,
    qty,
    (
        sum(qty) OVER (by_week ROWS BETWEEN 25 PRECEDING AND 25 FOLLOWING)
        + (lag(qty, 26) OVER by_week + lead(qty, 26) OVER by_week) / 2
    ) / 52 AS trend_qty,
    CASE WHEN trend_qty = 0 THEN 0 ELSE qty / trend_qty END AS seasonal_ratio
FROM weeks JOIN iso_weeks USING (slot)
WINDOW by_week AS (PARTITION BY g ORDER BY slot)
