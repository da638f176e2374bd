-- uses: records_with_sales
SELECT
    region_seg1,
    product_seg2,
    count(*) AS record_count,
    sum(abs(sales_qty)) AS actual_volume,
    sum(abs(sales_qty - CASE WHEN isfinite(fcst) THEN fcst ELSE 0 END)) AS base_error,
    sum(abs(sales_qty - CASE WHEN isfinite(new_fcst) THEN new_fcst ELSE 0 END)) AS adjusted_error,
    base_error / nullif(actual_volume, 0) AS base_rate,
    adjusted_error / nullif(actual_volume, 0) AS adjusted_rate
FROM records_with_sales
WHERE sales_qty IS NOT NULL
GROUP BY region_seg1, product_seg2
