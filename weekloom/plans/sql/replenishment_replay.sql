-- uses: totals
WITH RECURSIVE weeks AS MATERIALIZED (
    SELECT
        s,
        dense_rank() OVER (ORDER BY s) AS series,
        n,
        CASE WHEN qty > 1e-9 THEN qty ELSE 0 END AS demand,
        avg(demand) OVER (PARTITION BY s ORDER BY n ROWS 3 PRECEDING) AS recent
    FROM totals
), replay AS (
    SELECT series, n, cover, cover * recent AS stock, 0::DOUBLE AS served, 0::DOUBLE AS due_next, 0::DOUBLE AS ordered
    FROM weeks, (VALUES (2), (3), (4)) AS covers(cover)
    WHERE n = 4
    UNION ALL
    SELECT
        series,
        weeks.n,
        cover,
        greatest(stock + due_next - demand, 0),
        least(stock + due_next, demand),
        ordered,
        greatest(cover * recent - greatest(stock + due_next - demand, 0) - ordered, 0)
    FROM replay JOIN weeks USING (series)
    WHERE weeks.n = replay.n + 1
)
SELECT
    s.*,
    cover AS cover_weeks,
    count(*)::INT AS week_count,
    sum(demand) AS demand_qty,
    sum(served) AS served_qty,
    avg(stock) AS mean_stock,
    served_qty / nullif(demand_qty, 0) AS fill_rate
FROM replay JOIN weeks USING (series, n)
WHERE n > 4
GROUP BY s, cover
