-- uses: known_at_latest AS known, forecast
SELECT
    grain,
    CASE WHEN grain <> 'total' THEN s.region_seg1 END AS region_seg1,
    CASE WHEN grain IN ('product_group', 'site') THEN s.product_seg2 END AS product_seg2,
    CASE WHEN grain = 'site' THEN s.region_seg3 END AS region_seg3,
    yearweek,
    count(*) AS series_count,
    sum(fcst) AS fcst,
    sum(fcst_time_series) AS fcst_time_series
FROM (SELECT *, unnest(['total', 'country', 'product_group', 'site']) AS grain FROM forecast WHERE horizon > 0)
GROUP BY ALL
