-- uses: messages
SELECT g.*, yearweek, count(*) AS series_count, count(*) FILTER (versions > 1) AS corrected_series, sum(qty) AS qty_sum
FROM (
    SELECT s, g, yearweek, count(*) AS versions, last(qty ORDER BY sent_at, message_id) AS qty
    FROM messages
    GROUP BY ALL
)
GROUP BY g, yearweek
