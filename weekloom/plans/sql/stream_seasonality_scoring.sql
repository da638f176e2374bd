-- uses: sales AS history, filled, messages
SELECT
    message_id,
    yearweek,
    qty,
    qty_mean,
    stdev,
    CASE WHEN qty_mean = 0 THEN 0 ELSE qty / qty_mean END AS seasonality,
    pow(size * qty - total, 2) > 9 * (size * squares - total * total) AS is_unusual
FROM messages
LEFT JOIN (
    SELECT
        g,
        avg(qty) AS qty_mean,
        stddev_pop(qty) AS stdev,
        count(*) AS size,
        sum(qty) AS total,
        sum(qty * qty) AS squares
    FROM filled
    GROUP BY g
) AS stats ON stats.g IS NOT DISTINCT FROM messages.g
WHERE iso_week <= 52
