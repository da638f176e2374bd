-- uses: sales AS history, filled
SELECT
    s.*,
    yearweek,
    qty,
    coalesce(avg(qty) OVER (PARTITION BY a, iso_week) / nullif(avg(qty) OVER (PARTITION BY a), 0), 0) AS season_index,
    coalesce(qty / nullif(season_index, 0), 0) AS adjusted_qty
FROM filled
