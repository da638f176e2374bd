-- uses: sales AS history, filled
SELECT s.*, yearweek, iso_year, iso_week, qty, is_filled FROM filled
