-- uses: edited_records
WITH requests AS (
    SELECT
        lookup_id,
        kind,
        CASE kind WHEN 'key' THEN idx END AS asked_key,
        CASE kind WHEN 'name' THEN item_name END AS asked_name
    FROM record_lookups
), counted AS (
    SELECT kind, asked_key, asked_name, min(lookup_id) AS lookup_id, count(*) AS request_count
    FROM requests
    WHERE asked_key IS NOT NULL OR asked_name IS NOT NULL
    GROUP BY kind, asked_key, asked_name
), asked AS (
    SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY kind ORDER BY request_count DESC, lookup_id) <= 50
), matches AS (
    SELECT lookup_id, idx FROM asked JOIN edited_records ON idx = asked_key
    UNION ALL
    SELECT lookup_id, idx FROM asked JOIN edited_records ON item_name = asked_name
), shown AS (
    SELECT COLUMNS('^(idx|item_name|.*_seg.)$'), coalesce(COLUMNS('^(yearweek|iso_.*|qty|ma|.*seasonality|.*fcst)$'), 0)
    FROM edited_records
)
SELECT lookup_id, kind, request_count, shown.*
FROM asked LEFT JOIN matches USING (lookup_id) LEFT JOIN shown ON shown.idx = matches.idx
