-- uses: sales
SELECT
    yearweek,
    iso_year,
    iso_week,
    monday,
    weeks_in_year,
    gap_weeks,
    yearweek(monday + 7 * abs(gap_weeks))::INT AS forward_yearweek,
    yearweek(monday - 7 * abs(gap_weeks))::INT AS back_yearweek
FROM (
    SELECT *, max(iso_week) OVER (PARTITION BY iso_year) AS weeks_in_year, unnest([0, 1, 4, 53, -3]) AS gap_weeks
    FROM iso_weeks
)
WHERE t BETWEEN (SELECT min(t) FROM sales) AND (SELECT max(t) FROM sales)
