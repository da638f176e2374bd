-- uses: iso_weeks
WITH weeks AS (
    SELECT * FROM iso_weeks WHERE iso_year BETWEEN 1900 AND 2099
), spellings AS (
    SELECT DISTINCT yearweek, iso_year, unnest([iso_week::VARCHAR, lpad(iso_week::VARCHAR, 2, '0')]) AS iso_week
    FROM weeks
)
SELECT
    sent.*,
    CASE
        WHEN code.yearweek = pair.yearweek THEN 'consistent'
        WHEN code.yearweek <> pair.yearweek THEN 'conflict'
        WHEN code.yearweek IS NOT NULL THEN 'code_only'
        WHEN pair.yearweek IS NOT NULL THEN 'repaired'
        ELSE 'lost'
    END AS status,
    coalesce(code.yearweek, pair.yearweek) AS usable_yearweek
FROM (SELECT yearweek, iso_year, iso_week, count(*) AS row_count FROM weekly_sellout GROUP BY ALL) AS sent
LEFT JOIN weeks AS code ON sent.yearweek = code.yearweek::VARCHAR
LEFT JOIN spellings AS pair ON sent.iso_year = pair.iso_year::VARCHAR AND sent.iso_week = pair.iso_week
