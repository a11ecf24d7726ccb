-- New model configs of accepted create requests, numbered after the current largest id.
WITH {judged}
SELECT request_id,
       (SELECT coalesce(max(id), 0) FROM llm_configs) + row_number() OVER (ORDER BY ts, request_id) AS id,
       x_user_id AS user_id, json_extract_string(obj, '$.name') AS name, json_extract_string(obj, '$.base_url') AS base_url,
       json_extract_string(obj, '$.api_key') AS api_key, json_extract_string(obj, '$.model') AS model,
       json_extract_string(obj, '$.folder_id') AS folder_id
FROM judged WHERE method = 'POST' AND route = '/configs/llm' AND outcome = 'ok'
