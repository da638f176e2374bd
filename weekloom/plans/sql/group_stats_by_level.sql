-- uses: sales AS history, filled
SELECT
    grain,
    g.*,
    CASE WHEN grain <> 'group' THEN s.region_seg2 END AS region_seg2,
    CASE WHEN grain = 'item' THEN s.product_seg3 END AS product_seg3,
    count(*) AS size,
    sum(qty) AS qty_sum,
    avg(qty) AS qty_mean,
    stddev_pop(qty) AS stdev
FROM (SELECT *, unnest(['group', 'channel', 'item']) AS grain FROM filled)
GROUP BY ALL
