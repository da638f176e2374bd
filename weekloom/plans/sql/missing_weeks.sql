-- uses: sales AS history, filled
SELECT s.*, yearweek FROM filled WHERE is_filled
