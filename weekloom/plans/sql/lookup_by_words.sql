SELECT lookup_id, r.idx, r.item_name, r.item_name = asked.item_name AS is_exact
FROM record_lookups AS asked JOIN plan_records AS r ON r.item_name LIKE '%' || replace(asked.item_name, ' ', '%') || '%'
WHERE kind = 'name' AND trim(asked.item_name, ' ') <> ''
