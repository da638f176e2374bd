-- uses: sales AS history, filled
SELECT a.*, iso_week, count(*) AS size, count(DISTINCT iso_year)::INT AS year_count, avg(qty) AS qty_mean
FROM filled
GROUP BY a, iso_week
