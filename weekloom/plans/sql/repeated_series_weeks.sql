-- uses: sales
SELECT
    s.*,
    yearweek,
    count(*) AS row_count,
    count(DISTINCT qty) AS distinct_qty,
    min(qty) AS qty_min,
    max(qty) AS qty_max,
    sum(qty) AS qty_sum,
    CASE WHEN distinct_qty = 1 THEN 'copy' ELSE 'conflict' END AS verdict
FROM sales
GROUP BY s, yearweek
HAVING row_count > 1
