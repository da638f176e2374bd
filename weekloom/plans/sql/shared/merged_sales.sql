-- uses: sales, figures
SELECT sales.* FROM sales ANTI JOIN figures ON sales.s IS NOT DISTINCT FROM figures.s AND sales.t = figures.t
UNION ALL
SELECT * EXCLUDE (message_id, sent_at) FROM figures
