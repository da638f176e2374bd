-- uses: records_with_sales
SELECT
    idx,
    CASE WHEN isfinite(qty) THEN qty ELSE 0 END AS stored_qty,
    sales_qty,
    CASE
        WHEN NOT is_real_week THEN 'bad_week'
        WHEN sales_qty IS NULL THEN 'future'
        WHEN abs(stored_qty - sales_qty) <= 0.000001 THEN 'equal'
        ELSE 'differs'
    END AS status
FROM records_with_sales
