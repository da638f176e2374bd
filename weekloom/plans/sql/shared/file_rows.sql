-- uses: file_headers
SELECT
    file_id,
    nullif(cells[list_position(header, 'region_seg1')], '') AS region_seg1,
    nullif(cells[list_position(header, 'product_seg1')], '') AS product_seg1,
    nullif(cells[list_position(header, 'product_seg2')], '') AS product_seg2,
    nullif(cells[list_position(header, 'region_seg2')], '') AS region_seg2,
    nullif(cells[list_position(header, 'region_seg3')], '') AS region_seg3,
    nullif(cells[list_position(header, 'product_seg3')], '') AS product_seg3,
    nullif(cells[list_position(header, 'yearweek')], '') AS yearweek,
    nullif(cells[list_position(header, 'iso_year')], '') AS iso_year,
    nullif(cells[list_position(header, 'iso_week')], '') AS iso_week,
    nullif(cells[list_position(header, 'qty')], '') AS qty
FROM file_lines JOIN file_headers USING (file_id)
WHERE is_usable AND n > 1 AND len(cells) = len(header)
