-- uses: forecast, sales
SELECT f.*, coalesce(sold.qty, 0) AS actual_qty
FROM forecast AS f
LEFT JOIN (SELECT s, t, sum(qty) AS qty FROM sales GROUP BY ALL) AS sold
    ON sold.s IS NOT DISTINCT FROM f.s AND sold.t = f.t
WHERE horizon > 0 AND iso_week <= 52
