-- uses: sales
SELECT nullif(COLUMNS('_seg'), '') AS '\0', yearweek, iso_year, iso_week, monday, qty
FROM (SELECT s.*, * FROM sales)
