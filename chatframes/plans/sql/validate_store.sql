-- Referential problems of the stored tables.
WITH pairs AS (SELECT chat_id, mcp_id, count(*) AS occurrences FROM chat_mcp GROUP BY chat_id, mcp_id),
     p AS (SELECT pairs.*, c.user_id AS cu, s.user_id AS su FROM pairs
           LEFT JOIN chats c ON c.id = pairs.chat_id LEFT JOIN mcp_configs s ON s.id = pairs.mcp_id)
SELECT 'orphan_messages' AS problem, chat_id, CAST(NULL AS BIGINT) AS item_id, count(*) AS occurrences
FROM messages WHERE chat_id NOT IN (SELECT id FROM chats) GROUP BY chat_id
UNION ALL SELECT 'link_no_chat', chat_id, mcp_id, occurrences FROM p WHERE cu IS NULL
UNION ALL SELECT 'link_no_server', chat_id, mcp_id, occurrences FROM p WHERE su IS NULL
UNION ALL SELECT 'link_foreign_server', chat_id, mcp_id, occurrences FROM p WHERE cu IS NOT NULL AND su IS NOT NULL AND cu <> su
UNION ALL SELECT 'link_repeated', chat_id, mcp_id, occurrences FROM p WHERE occurrences > 1
