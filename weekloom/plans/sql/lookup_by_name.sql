-- uses: shown_records
SELECT lookup_id, r.*
FROM record_lookups AS asked JOIN shown_records AS r ON r.item_name = asked.item_name
WHERE kind = 'name'
