-- uses: week_codes, spellings
WITH usable AS (
    SELECT raw.*, row_number() OVER () AS id, usable_yearweek, status, TRY_CAST(qty AS DOUBLE) AS quantity
    FROM weekly_sellout AS raw
    JOIN week_codes AS code
        ON (raw.yearweek, raw.iso_year, raw.iso_week) IS NOT DISTINCT FROM (code.yearweek, code.iso_year, code.iso_week)
    WHERE usable_yearweek IS NOT NULL
        AND regexp_full_match(qty, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(quantity)
), respelled AS (
    SELECT
        id, usable_yearweek, status, quantity,
        list(sent ORDER BY segment) AS old,
        list(coalesce(usual_spelling, sent) ORDER BY segment) AS usual
    FROM (FROM usable UNPIVOT INCLUDE NULLS (sent FOR segment IN (COLUMNS('_seg'))))
    LEFT JOIN spellings ON segment_name = segment AND spelling = sent
    GROUP BY ALL
), united AS (
    -- In the order of their names, product_seg1 is the first of the segments.
    SELECT *, [first_value(usual[1]) OVER commonest] || usual[2:] AS new
    FROM (SELECT *, count(*) OVER (PARTITION BY usual) AS frequency FROM respelled)
    WINDOW commonest AS (PARTITION BY usual[2:] ORDER BY frequency DESC, usual[1] NULLS FIRST)
)
SELECT
    new[4] AS region_seg1, new[1] AS product_seg1, new[2] AS product_seg2,
    new[5] AS region_seg2, new[6] AS region_seg3, new[3] AS product_seg3,
    usable_yearweek AS yearweek,
    sum(DISTINCT quantity) AS qty,
    count(*) AS source_rows,
    count(*) FILTER (status = 'repaired' OR new IS DISTINCT FROM old) AS repaired_rows,
    count(DISTINCT quantity) > 1 AS has_conflict
FROM united
GROUP BY ALL
