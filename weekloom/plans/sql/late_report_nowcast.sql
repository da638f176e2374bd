-- uses: messages
WITH sent AS (
    SELECT *, (sent_at::DATE - DATE '1900-01-01') // 7 AS sent_t FROM messages
), aged AS (
    SELECT *, (max(sent_t) OVER () - t)::INT AS age_weeks FROM sent QUALIFY t >= min(sent_t) OVER () - 1
), series_known AS (
    SELECT s, yearweek, age_weeks, k, last(qty ORDER BY sent_at, message_id) FILTER (sent_t - t <= k) AS qty
    FROM aged, (SELECT age_weeks AS k FROM aged UNION VALUES (1), (8)) AS lags
    GROUP BY ALL
), known AS (
    SELECT s.region_seg1, s.product_seg2, yearweek, age_weeks, k, coalesce(sum(qty), 0) AS qty
    FROM series_known
    GROUP BY ALL
), settled AS (
    SELECT region_seg1 AS country, k, sum(qty) AS early, sum(early) FILTER (k = 8) OVER (PARTITION BY country) AS final
    FROM known
    WHERE age_weeks >= 8
    GROUP BY country, k
), weeks AS (
    SELECT
        region_seg1, product_seg2, yearweek, age_weeks,
        sum(qty) FILTER (k = 1) AS first_qty,
        sum(qty) FILTER (k = age_weeks) AS known_qty
    FROM known
    GROUP BY ALL
)
SELECT
    weeks.*,
    CASE WHEN age_weeks < 8 AND early > 0 AND final > 0 THEN final / early ELSE 1 END AS factor,
    known_qty * factor AS expected_qty
FROM weeks LEFT JOIN settled ON country IS NOT DISTINCT FROM region_seg1 AND k = age_weeks
