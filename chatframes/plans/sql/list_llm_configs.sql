-- Authenticated GET /configs/llm requests joined to the caller's configs.
SELECT r.request_id, c.id, c.user_id, c.name, c.base_url, c.model, c.folder_id
FROM (SELECT DISTINCT request_id, x_user_id FROM api_requests
      WHERE method = 'GET' AND route = '/configs/llm' AND x_api_key = 'srv-7c1e0b5a2f'
        AND x_user_id IS NOT NULL AND x_user_id <> '') r
JOIN llm_configs c ON c.user_id = r.x_user_id
