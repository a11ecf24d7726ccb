-- Authenticated GET /chats requests joined to the caller's chats.
SELECT r.request_id, c.id, c.user_id, c.created_at
FROM (SELECT DISTINCT request_id, x_user_id FROM api_requests
      WHERE method = 'GET' AND route = '/chats' AND x_api_key = 'srv-7c1e0b5a2f'
        AND x_user_id IS NOT NULL AND x_user_id <> '') r
JOIN chats c ON c.user_id = r.x_user_id
