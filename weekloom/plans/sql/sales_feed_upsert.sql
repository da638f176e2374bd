-- uses: merged_sales
SELECT
    unnest(m.s),
    m.yearweek,
    m.qty,
    CASE WHEN figures.t IS NULL THEN 'history' WHEN earlier.t IS NULL THEN 'added' ELSE 'replaced' END AS origin
FROM merged_sales AS m
LEFT JOIN figures ON figures.s IS NOT DISTINCT FROM m.s AND figures.t = m.t
LEFT JOIN (SELECT DISTINCT s, t FROM sales) AS earlier ON earlier.s IS NOT DISTINCT FROM m.s AND earlier.t = m.t
