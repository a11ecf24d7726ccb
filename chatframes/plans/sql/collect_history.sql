-- Each chat's stored messages ranked by id.
SELECT chat_id, CAST(row_number() OVER (PARTITION BY chat_id ORDER BY id) - 1 AS INTEGER) AS pos, role, content
FROM messages
