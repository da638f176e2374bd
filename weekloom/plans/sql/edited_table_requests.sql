-- uses: edited_records
WITH requests AS (
    SELECT kind AS request_kind, lookup_id AS request_id FROM record_lookups WHERE kind IN ('key', 'name')
    UNION ALL
    SELECT 'search', search_id FROM saved_searches
), matches AS (
    SELECT kind AS request_kind, lookup_id AS request_id, idx
    FROM record_lookups JOIN edited_records USING (idx)
    WHERE kind = 'key'
    UNION ALL
    SELECT kind, lookup_id, r.idx FROM record_lookups JOIN edited_records AS r USING (item_name) WHERE kind = 'name'
    UNION ALL
    SELECT 'search', search_id, idx
    FROM (UNPIVOT edited_records ON COLUMNS('item_name|_seg') INTO NAME field VALUE content)
    JOIN saved_searches ON field = translate(field_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    WHERE CASE WHEN is_literal THEN contains(content, search_text) ELSE content LIKE '%' || search_text || '%' END
), shown AS (
    SELECT
        COLUMNS('^(idx|item_name|.*_seg.)$'),
        coalesce(COLUMNS('^(yearweek|iso_.*|qty|ma|.*seasonality|.*fcst)$'), 0),
        last_op
    FROM edited_records
)
SELECT request_kind, request_id, shown.idx IS NOT NULL AS found, shown.*
FROM requests LEFT JOIN matches USING (request_kind, request_id) LEFT JOIN shown ON shown.idx = matches.idx
