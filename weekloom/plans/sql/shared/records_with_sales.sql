-- uses: sales
SELECT
    r.*,
    w.t IS NOT NULL AS is_real_week,
    CASE WHEN w.t <= (SELECT max(t) FROM sales) THEN coalesce(sold.qty, 0) END AS sales_qty
FROM plan_records AS r
LEFT JOIN iso_weeks AS w ON w.yearweek = r.yearweek AND w.iso_year BETWEEN 1900 AND 2099
LEFT JOIN (SELECT a, s.product_seg3, yearweek, sum(qty) AS qty FROM sales GROUP BY ALL) AS sold
    ON sold.a IS NOT DISTINCT FROM struct_pack(r.region_seg1, r.product_seg2, r.region_seg2, r.region_seg3)
    AND sold.product_seg3 IS NOT DISTINCT FROM r.product_seg3
    AND sold.yearweek = r.yearweek
