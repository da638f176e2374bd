-- uses: merged_sales AS history, indexed
SELECT s.*, yearweek, iso_year, iso_week, qty, size, qty_mean, stdev, seasonality, touched.g IS NOT NULL AS refreshed
FROM indexed LEFT JOIN (SELECT DISTINCT g FROM messages) AS touched ON touched.g IS NOT DISTINCT FROM indexed.g
