-- Row counts before and after deleting user 1042's chats with their messages and links.
SELECT 'chats' AS table_name, (SELECT count(*) FROM chats) AS rows_before,
       (SELECT count(*) FROM chats WHERE user_id IS NULL OR user_id <> '1042') AS rows_after
UNION ALL SELECT 'messages', (SELECT count(*) FROM messages),
       (SELECT count(*) FROM messages WHERE chat_id NOT IN (SELECT id FROM chats WHERE user_id = '1042'))
UNION ALL SELECT 'chat_mcp', (SELECT count(*) FROM chat_mcp),
       (SELECT count(*) FROM chat_mcp WHERE chat_id NOT IN (SELECT id FROM chats WHERE user_id = '1042'))
