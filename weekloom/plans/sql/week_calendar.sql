-- uses: sales
SELECT s.*, yearweek, iso_year, iso_week, monday, weeks_in_year
FROM (SELECT s, unnest(generate_series(min(t), max(t))) AS t FROM sales GROUP BY s)
JOIN (SELECT *, max(iso_week) OVER (PARTITION BY iso_year) AS weeks_in_year FROM iso_weeks) USING (t)
