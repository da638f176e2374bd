-- uses: merged_sales
SELECT 'issued' AS run, max(t) OVER () AS origin, * FROM merged_sales
