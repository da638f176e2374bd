-- uses: totals
WITH confirmed AS (
    SELECT s, slot, qty, qty > 0 AND max(qty) OVER next_weeks > 0 AS is_confirmed
    FROM totals
    WINDOW next_weeks AS (PARTITION BY s ORDER BY slot ROWS BETWEEN 1 FOLLOWING AND 4 FOLLOWING)
), dated AS (
    SELECT *, min(slot) FILTER (is_confirmed) OVER (PARTITION BY s) AS launch_slot FROM confirmed
), launches AS (
    SELECT s, slot - launch_slot + 1 AS n, qty, avg(qty) OVER launch AS launch_mean
    FROM dated
    WHERE n BETWEEN 1 AND 26 AND launch_slot >= (SELECT min(launch_slot) + 13 FROM dated)
    WINDOW launch AS (PARTITION BY s)
    QUALIFY count(*) OVER launch = 26 AND launch_mean > 0
)
SELECT s.product_seg2, n::INT AS age_weeks, count(*) AS series_count, sum(qty) / sum(launch_mean) AS launch_index
FROM launches
GROUP BY ALL
