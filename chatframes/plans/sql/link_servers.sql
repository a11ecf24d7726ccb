-- chat_mcp plus each accepted pair that is not stored yet, once.
WITH {judged},
p AS (SELECT DISTINCT chat_id, mcp_id FROM judged WHERE method = 'POST' AND route = '/chats/{chat_id}/mcp/{mcp_id}' AND outcome = 'ok')
SELECT chat_id, mcp_id FROM chat_mcp
UNION ALL
SELECT chat_id, mcp_id FROM p WHERE NOT EXISTS (SELECT 1 FROM chat_mcp c WHERE c.chat_id = p.chat_id AND c.mcp_id = p.mcp_id)
