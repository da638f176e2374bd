-- uses: checked_sales
SELECT
    date_trunc('hour', sent_at) AS hour_start,
    region_seg1,
    count(*) AS message_count,
    count(*) FILTER (delay IS NULL) AS invalid_count,
    count(*) FILTER (delay > 7) AS late_count,
    max(delay)::INT AS max_delay_days
FROM (SELECT *, CASE WHEN quantity IS NOT NULL THEN sent_at::DATE - (w.monday + 6) END AS delay FROM checked_sales)
WHERE message_id IS NOT NULL
GROUP BY ALL
