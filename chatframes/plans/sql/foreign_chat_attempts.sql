-- Authenticated requests naming a chat owned by someone else.
SELECT r.request_id, r.ts, r.route, r.chat_id, r.x_user_id AS caller, c.user_id AS owner
FROM (SELECT DISTINCT request_id, ts, route, chat_id, x_api_key, x_user_id FROM api_requests
      WHERE route IN ('/chats/{chat_id}', '/chats/{chat_id}/messages', '/chats/{chat_id}/mcp/{mcp_id}')
        AND x_api_key = 'srv-7c1e0b5a2f' AND x_user_id IS NOT NULL AND x_user_id <> '') r
JOIN chats c ON c.id = r.chat_id
WHERE r.x_user_id <> c.user_id
