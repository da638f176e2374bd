-- uses: known_at_latest, merged_sales
SELECT * FROM known_at_latest
UNION ALL
SELECT 'revised' AS run, (SELECT max(t) FROM sales) AS origin, * FROM merged_sales WHERE t <= (SELECT max(t) FROM sales)
