-- uses: edited_records, merged_sales
WITH planned AS (
    SELECT
        struct_pack(region_seg1, product_seg2, region_seg2, region_seg3, product_seg3, yearweek) AS item_week,
        count(*) AS record_count,
        sum(CASE WHEN isfinite(new_fcst) THEN new_fcst ELSE 0 END) AS planned_qty
    FROM edited_records
    WHERE yearweek IN (SELECT yearweek FROM iso_weeks WHERE iso_year BETWEEN 1900 AND 2099)
    GROUP BY item_week
), sold AS (
    SELECT struct_insert(a, product_seg3 := s.product_seg3, yearweek := yearweek) AS item_week, sum(qty) AS actual_qty
    FROM merged_sales
    GROUP BY item_week
), listed AS (
    SELECT item_week FROM planned
    UNION
    SELECT struct_insert(a, product_seg3 := s.product_seg3, yearweek := yearweek) FROM messages
)
SELECT
    unnest(listed.item_week),
    coalesce(record_count, 0) AS record_count,
    planned_qty,
    actual_qty,
    CASE
        WHEN planned_qty IS NULL THEN 'unplanned'
        WHEN actual_qty IS NULL THEN 'unreported'
        WHEN actual_qty - planned_qty > 1e-6 THEN 'over'
        WHEN planned_qty - actual_qty > 1e-6 THEN 'under'
        ELSE 'met'
    END AS status
FROM listed
LEFT JOIN planned ON planned.item_week IS NOT DISTINCT FROM listed.item_week
LEFT JOIN sold ON sold.item_week IS NOT DISTINCT FROM listed.item_week
