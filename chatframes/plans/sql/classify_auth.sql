-- Authentication verdict per logged request (token of the recorded deployment).
SELECT request_id,
       CASE WHEN route IN ('/health', '/') THEN 'ok'
            WHEN x_api_key IS NULL OR x_api_key = '' OR x_user_id IS NULL OR x_user_id = '' THEN 'auth_missing'
            WHEN x_api_key <> 'srv-7c1e0b5a2f' THEN 'auth_wrong'
            ELSE 'ok' END AS outcome
FROM (SELECT DISTINCT request_id, route, x_api_key, x_user_id FROM api_requests)
