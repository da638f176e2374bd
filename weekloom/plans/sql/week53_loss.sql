-- uses: sales
SELECT
    g.*,
    iso_year,
    count(*) FILTER (iso_week = 53) AS dropped_rows,
    sum(qty) FILTER (iso_week = 53) AS dropped_qty,
    sum(qty) AS year_qty,
    coalesce(dropped_qty / nullif(year_qty, 0), 0) AS dropped_share
FROM sales
GROUP BY g, iso_year
HAVING dropped_rows > 0
