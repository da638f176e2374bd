-- uses: sales AS history, indexed
SELECT
    g.*,
    iso_week,
    count(*)::INT AS year_count,
    avg(yearly) AS mean_index,
    min(yearly) AS min_index,
    max(yearly) AS max_index
FROM (SELECT g, iso_year, iso_week, avg(seasonality) AS yearly FROM indexed GROUP BY ALL)
GROUP BY g, iso_week
