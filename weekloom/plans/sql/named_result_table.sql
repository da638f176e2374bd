-- uses: edited_records
WITH stages AS (
    SELECT unnest(['loaded', 'inserted']) AS stage, * FROM plan_records
    UNION ALL BY NAME
    SELECT unnest(['inserted', 'updated']) AS stage, * FROM new_records
    UNION ALL BY NAME
    SELECT 'updated' AS stage, * FROM updated_records
    UNION ALL BY NAME
    SELECT 'deleted' AS stage, * FROM edited_records
)
SELECT
    stage,
    region_seg1,
    product_seg2,
    count(*) AS record_count,
    max(idx) AS max_idx,
    count(DISTINCT item_name) AS name_count,
    coalesce(sum(qty) FILTER (isfinite(qty)), 0) AS qty_sum,
    coalesce(sum(new_fcst) FILTER (isfinite(new_fcst)), 0) AS new_fcst_sum
FROM stages
GROUP BY ALL
