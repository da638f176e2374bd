-- uses: sales AS history, indexed
SELECT
    s.region_seg1, s.region_seg3, s.region_seg2, s.product_seg1, s.product_seg2, s.product_seg3,
    yearweek, iso_year, iso_week, qty, size, qty_mean, stdev, seasonality
FROM indexed
