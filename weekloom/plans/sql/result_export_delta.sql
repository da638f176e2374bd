-- uses: edited_records
WITH compared AS (
    SELECT
        coalesce(stored.idx, exported.idx) AS idx,
        CASE WHEN exported.idx IS NULL THEN 'insert' WHEN stored.idx IS NULL THEN 'delete' ELSE 'update' END AS op,
        concat_ws(
            ',',
            IF(stored.item_name IS DISTINCT FROM exported.item_name, 'item_name', NULL),
            IF(stored.region_seg1 IS DISTINCT FROM exported.region_seg1, 'region_seg1', NULL),
            IF(stored.product_seg2 IS DISTINCT FROM exported.product_seg2, 'product_seg2', NULL),
            IF(stored.region_seg2 IS DISTINCT FROM exported.region_seg2, 'region_seg2', NULL),
            IF(stored.region_seg3 IS DISTINCT FROM exported.region_seg3, 'region_seg3', NULL),
            IF(stored.product_seg3 IS DISTINCT FROM exported.product_seg3, 'product_seg3', NULL),
            IF(stored.yearweek IS DISTINCT FROM exported.yearweek, 'yearweek', NULL),
            IF(stored.iso_year IS DISTINCT FROM exported.iso_year, 'iso_year', NULL),
            IF(stored.iso_week IS DISTINCT FROM exported.iso_week, 'iso_week', NULL),
            IF(stored.qty IS DISTINCT FROM exported.qty, 'qty', NULL),
            IF(stored.ma IS DISTINCT FROM exported.ma, 'ma', NULL),
            IF(stored.seasonality IS DISTINCT FROM exported.seasonality, 'seasonality', NULL),
            IF(stored.fcst IS DISTINCT FROM exported.fcst, 'fcst', NULL),
            IF(stored.new_seasonality IS DISTINCT FROM exported.new_seasonality, 'new_seasonality', NULL),
            IF(stored.new_fcst IS DISTINCT FROM exported.new_fcst, 'new_fcst', NULL)
        ) AS changed_fields,
        stored.* EXCLUDE (idx, last_op)
    FROM edited_records AS stored
    FULL JOIN plan_records AS exported ON stored.idx = exported.idx
)
SELECT * REPLACE (IF(op = 'update', changed_fields, '') AS changed_fields)
FROM compared
WHERE op <> 'update' OR changed_fields <> ''
