-- uses: sales AS history, filled
SELECT
    s.*,
    yearweek,
    qty,
    avg(qty) OVER (PARTITION BY s) AS qty_mean,
    stddev_pop(qty) OVER (PARTITION BY s) AS stdev,
    least(greatest(qty, qty_mean - 3 * stdev), qty_mean + 3 * stdev) AS capped_qty
FROM filled
