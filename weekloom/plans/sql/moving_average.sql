-- uses: totals
SELECT s.*, yearweek, qty, avg(qty) OVER last_four AS ma, (count(*) OVER last_four)::INT AS window_weeks
FROM totals
WINDOW last_four AS (PARTITION BY s ORDER BY n ROWS 3 PRECEDING)
