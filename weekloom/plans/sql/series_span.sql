-- uses: sales
SELECT
    s.*,
    min(yearweek) AS first_yearweek,
    max(yearweek) AS last_yearweek,
    max(t) - min(t) + 1 AS span_weeks,
    count(DISTINCT t)::INT AS reported_weeks,
    count(*) AS row_count,
    sum(qty) AS qty_sum,
    max(max(t)) OVER () - max(t) AS idle_weeks
FROM sales
GROUP BY s
