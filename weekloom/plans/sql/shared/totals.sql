-- uses: sales AS history, filled
-- One row per series and week of the filled history, numbered from 1.
SELECT s, g, yearweek, slot, sum(qty) AS qty, row_number() OVER (PARTITION BY s ORDER BY slot) AS n
FROM filled
GROUP BY s, g, yearweek, slot
