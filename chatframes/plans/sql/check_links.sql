-- Link requests: parsed server id, the server's name when accepted, and the verdict.
WITH {judged}
SELECT request_id, chat_id, mcp_id, CASE WHEN outcome = 'ok' THEN own_server_name END AS mcp_name, outcome
FROM judged WHERE method = 'POST' AND route = '/chats/{chat_id}/mcp/{mcp_id}'
