-- uses: sales
SELECT s.*, yearweek, iso_year, iso_week, monday, qty FROM sales
