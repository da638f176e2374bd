-- uses: known_at_latest AS known, forecast
WITH issued AS (
    SELECT
        struct_insert(a, product_seg3 := s.product_seg3, yearweek := yearweek) AS item_week,
        {'fcst': sum(fcst), 'new_seasonality': max(profile_qty), 'new_fcst': sum(fcst_time_series)} AS figures
    FROM forecast
    WHERE horizon > 0
    GROUP BY item_week
), records AS (
    SELECT
        idx,
        struct_pack(region_seg1, product_seg2, region_seg2, region_seg3, product_seg3, yearweek) AS item_week,
        struct_pack(fcst, new_seasonality, new_fcst) AS figures
    FROM plan_records
)
SELECT
    idx AS stored_idx,
    unnest(coalesce(issued.item_week, records.item_week)),
    unnest(coalesce(issued.figures, records.figures)),
    CASE WHEN idx IS NULL THEN 'insert' WHEN issued.figures IS NULL THEN 'none' ELSE 'update' END AS merge_op
FROM records FULL JOIN issued ON issued.item_week IS NOT DISTINCT FROM records.item_week
