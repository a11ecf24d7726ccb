-- New tool servers of accepted create requests, numbered after the current largest id.
WITH {judged}
SELECT request_id,
       (SELECT coalesce(max(id), 0) FROM mcp_configs) + row_number() OVER (ORDER BY ts, request_id) AS id,
       x_user_id AS user_id, json_extract_string(obj, '$.name') AS name, json_extract_string(obj, '$.url') AS url,
       json_extract_string(obj, '$.token') AS token
FROM judged WHERE method = 'POST' AND route = '/mcp-configs' AND outcome = 'ok'
