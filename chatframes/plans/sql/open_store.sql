-- Row and key counts of the five stored tables.
SELECT 'llm_configs' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_keys FROM llm_configs
UNION ALL SELECT 'mcp_configs', count(*), count(DISTINCT id) FROM mcp_configs
UNION ALL SELECT 'chats', count(*), count(DISTINCT id) FROM chats
UNION ALL SELECT 'messages', count(*), count(DISTINCT id) FROM messages
UNION ALL SELECT 'chat_mcp', count(*), count(DISTINCT (chat_id, mcp_id)) FROM chat_mcp
