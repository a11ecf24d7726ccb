-- Distinct links whose chat and server both exist, with both owners.
SELECT l.chat_id, l.mcp_id, s.name, s.url, s.user_id AS server_user_id, c.user_id AS chat_user_id
FROM (SELECT DISTINCT chat_id, mcp_id FROM chat_mcp) l
JOIN chats c ON c.id = l.chat_id
JOIN mcp_configs s ON s.id = l.mcp_id
