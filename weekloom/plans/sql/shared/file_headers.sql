-- uses: file_lines
SELECT
    file_id,
    cells AS header,
    coalesce(list_bool_and([
        len([cell FOR cell IN cells IF cell = wanted]) = 1
        FOR wanted IN [
            'region_seg1', 'product_seg1', 'product_seg2', 'region_seg2', 'region_seg3', 'product_seg3',
            'yearweek', 'iso_year', 'iso_week', 'qty'
        ]
    ]), false) AS is_usable
FROM file_lines
WHERE n = 1
