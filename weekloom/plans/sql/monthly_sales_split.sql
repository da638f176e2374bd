-- uses: sales
SELECT g.*, date_trunc('month', monday + weekday::INT)::DATE AS month_start, sum(qty) / 7 AS qty
FROM (SELECT *, unnest(range(7)) AS weekday FROM sales)
GROUP BY g, month_start
