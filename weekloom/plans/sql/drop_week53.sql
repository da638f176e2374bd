-- uses: sales
SELECT s.*, yearweek, qty FROM sales WHERE iso_week <= 52
