-- uses: figures AS history, filled
SELECT s.*, yearweek, qty, is_filled FROM filled
