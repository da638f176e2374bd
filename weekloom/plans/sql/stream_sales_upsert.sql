-- uses: figures
SELECT s.*, yearweek, qty, message_id, sent_at FROM figures
