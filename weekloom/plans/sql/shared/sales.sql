-- uses: valid_rows
SELECT * EXCLUDE (message_id, sent_at) FROM valid_rows WHERE message_id IS NULL
