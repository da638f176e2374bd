-- uses: filled
SELECT
    *,
    count(*) OVER whole_group AS size,
    avg(qty) OVER whole_group AS qty_mean,
    stddev_pop(qty) OVER whole_group AS stdev,
    coalesce(qty / nullif(qty_mean, 0), 0) AS seasonality
FROM filled
WINDOW whole_group AS (PARTITION BY g)
