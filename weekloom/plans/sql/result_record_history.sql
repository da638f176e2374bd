-- uses: changes
WITH events AS (
    SELECT *
    FROM (
        SELECT * FROM plan_records
        UNION ALL BY NAME
        SELECT * FROM changes WHERE op IN ('update', 'delete') AND idx IN (SELECT idx FROM plan_records)
    )
), versions AS (
    SELECT
        *,
        (row_number() OVER in_order - 1)::INT AS version_no,
        lead(changed_at) OVER in_order AS valid_to,
        lag(events, 1, events) OVER in_order AS was
    FROM events
    WINDOW in_order AS (PARTITION BY idx ORDER BY changed_at NULLS FIRST, change_id)
    QUALIFY count(*) FILTER (op = 'delete') OVER in_order = 0
)
SELECT
    idx,
    version_no,
    change_id,
    changed_at AS valid_from,
    valid_to,
    concat_ws(
        ',',
        CASE WHEN item_name IS DISTINCT FROM was.item_name THEN 'item_name' END,
        CASE WHEN region_seg1 IS DISTINCT FROM was.region_seg1 THEN 'region_seg1' END,
        CASE WHEN product_seg2 IS DISTINCT FROM was.product_seg2 THEN 'product_seg2' END,
        CASE WHEN region_seg2 IS DISTINCT FROM was.region_seg2 THEN 'region_seg2' END,
        CASE WHEN region_seg3 IS DISTINCT FROM was.region_seg3 THEN 'region_seg3' END,
        CASE WHEN product_seg3 IS DISTINCT FROM was.product_seg3 THEN 'product_seg3' END,
        CASE WHEN yearweek IS DISTINCT FROM was.yearweek THEN 'yearweek' END,
        CASE WHEN iso_year IS DISTINCT FROM was.iso_year THEN 'iso_year' END,
        CASE WHEN iso_week IS DISTINCT FROM was.iso_week THEN 'iso_week' END,
        CASE WHEN qty IS DISTINCT FROM was.qty THEN 'qty' END,
        CASE WHEN ma IS DISTINCT FROM was.ma THEN 'ma' END,
        CASE WHEN seasonality IS DISTINCT FROM was.seasonality THEN 'seasonality' END,
        CASE WHEN fcst IS DISTINCT FROM was.fcst THEN 'fcst' END,
        CASE WHEN new_seasonality IS DISTINCT FROM was.new_seasonality THEN 'new_seasonality' END,
        CASE WHEN new_fcst IS DISTINCT FROM was.new_fcst THEN 'new_fcst' END
    ) AS changed_fields,
    * EXCLUDE (idx, version_no, change_id, changed_at, valid_to, op, was)
FROM versions
