-- uses: sales, merged_sales
SELECT 1 AS run, 0 AS origin, * FROM sales UNION ALL SELECT 2, 0, * FROM merged_sales
