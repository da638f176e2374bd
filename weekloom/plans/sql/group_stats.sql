-- uses: sales AS history, filled
SELECT g.*, count(*) AS size, sum(qty) AS qty_sum, avg(qty) AS qty_mean, stddev_pop(qty) AS stdev FROM filled GROUP BY g
