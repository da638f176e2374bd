-- uses: shown_records
SELECT search_id, r.*
FROM (UNPIVOT plan_records ON COLUMNS('item_name|_seg') INTO NAME field VALUE content) AS texts
JOIN saved_searches ON field = translate(field_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
JOIN shown_records AS r ON r.idx = texts.idx
WHERE CASE WHEN is_literal THEN contains(content, search_text) ELSE content LIKE '%' || search_text || '%' END
