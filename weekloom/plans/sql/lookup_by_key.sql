-- uses: shown_records
SELECT lookup_id, asked.idx, r.idx IS NOT NULL AS found, r.* EXCLUDE (idx)
FROM record_lookups AS asked LEFT JOIN shown_records AS r ON r.idx = asked.idx
WHERE kind = 'key'
