-- uses: sales, file_rows
-- The history in which each series-week has the rows of the last file that holds any.
WITH filed AS (
    SELECT
        struct_pack(region_seg1, product_seg1, product_seg2, region_seg2, region_seg3, product_seg3) AS s,
        struct_pack(region_seg1, product_seg2, region_seg2, region_seg3) AS a,
        w.*,
        TRY_CAST(f.qty AS DOUBLE) AS qty,
        file_id
    FROM file_rows AS f JOIN iso_weeks AS w ON f.yearweek = w.yearweek::VARCHAR
    WHERE w.iso_year BETWEEN 1900 AND 2099
        AND regexp_full_match(f.qty, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(TRY_CAST(f.qty AS DOUBLE))
)
SELECT 'issued' AS run, max(t) OVER () AS origin, *
FROM (SELECT * FROM sales UNION ALL BY NAME SELECT * FROM filed)
QUALIFY rank() OVER (PARTITION BY s, t ORDER BY file_id DESC NULLS LAST) = 1
