-- uses: file_headers, iso_weeks
WITH body AS (
    SELECT
        file_id,
        coalesce(len(cells) = len(header), false) AS is_well_formed,
        cells[list_position(header, 'yearweek')] AS code,
        cells[list_position(header, 'qty')] AS qty
    FROM file_lines JOIN file_headers USING (file_id)
    WHERE is_usable AND n > 1
), checked AS (
    SELECT *, coalesce(
        code IN (SELECT yearweek::VARCHAR FROM iso_weeks WHERE iso_year BETWEEN 1900 AND 2099)
        AND regexp_full_match(qty, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(TRY_CAST(qty AS DOUBLE)),
        false
    ) AS is_valid
    FROM body
)
SELECT
    file_id,
    CASE WHEN is_usable THEN 'loaded' WHEN NOT is_usable THEN 'bad_header' ELSE 'empty' END AS status,
    count(*) FILTER (is_well_formed AND is_valid) AS valid_rows,
    count(*) FILTER (is_well_formed AND NOT is_valid) AS invalid_rows,
    count(*) FILTER (NOT is_well_formed) AS malformed_lines,
    coalesce(sum(TRY_CAST(qty AS DOUBLE)) FILTER (is_well_formed AND is_valid), 0) AS qty_sum
FROM sellout_files LEFT JOIN file_headers USING (file_id) LEFT JOIN checked USING (file_id)
GROUP BY ALL
