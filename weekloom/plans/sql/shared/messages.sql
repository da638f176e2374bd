-- uses: valid_rows
SELECT * FROM valid_rows WHERE message_id IS NOT NULL
