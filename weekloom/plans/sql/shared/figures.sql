-- uses: messages
-- The winning message of each series-week.
SELECT * FROM messages QUALIFY row_number() OVER (PARTITION BY s, t ORDER BY sent_at DESC, message_id DESC) = 1
