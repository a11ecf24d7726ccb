r AS (SELECT DISTINCT * FROM api_requests),
a AS (
  SELECT r.*,
    CASE WHEN route IN ('/health', '/') THEN 'ok'
         WHEN x_api_key IS NULL OR x_api_key = '' OR x_user_id IS NULL OR x_user_id = '' THEN 'auth_missing'
         WHEN x_api_key <> 'srv-7c1e0b5a2f' THEN 'auth_wrong' ELSE 'ok' END AS auth,
    CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS obj
  FROM r),
b AS (
  SELECT a.*,
    CASE WHEN method <> 'POST' THEN NULL
         WHEN route = '/configs/llm' THEN coalesce(json_type(obj, '$.name') = 'VARCHAR' AND json_type(obj, '$.base_url') = 'VARCHAR'
              AND json_type(obj, '$.api_key') = 'VARCHAR' AND json_type(obj, '$.model') = 'VARCHAR'
              AND coalesce(json_type(obj, '$.folder_id') IN ('VARCHAR', 'NULL'), true), false)
         WHEN route = '/mcp-configs' THEN coalesce(json_type(obj, '$.name') = 'VARCHAR' AND json_type(obj, '$.url') = 'VARCHAR'
              AND json_type(obj, '$.token') = 'VARCHAR', false)
         WHEN route = '/chats' THEN coalesce(obj IS NOT NULL AND coalesce(json_type(obj, '$.name') IN ('VARCHAR', 'NULL'), true), false)
         WHEN route = '/chats/{chat_id}/messages' THEN coalesce(json_type(obj, '$.message') = 'VARCHAR', false)
    END AS valid,
    CASE WHEN route = '/chats/{chat_id}/mcp/{mcp_id}' AND regexp_full_match(mcp_id_raw, '\s*[+-]?[0-9]+(_[0-9]+)*\s*')
         THEN TRY_CAST(replace(trim(mcp_id_raw), '_', '') AS BIGINT) END AS mcp_id
  FROM a),
cfg AS (SELECT user_id, id, model, base_url, folder_id,
               CASE WHEN folder_id IS NOT NULL AND folder_id <> '' THEN 'gpt://' || folder_id || '/' || model ELSE model END AS model_uri
        FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY id) AS rn FROM llm_configs) WHERE rn = 1),
o AS (
  SELECT b.*,
    EXISTS (SELECT 1 FROM chats c WHERE c.id = b.chat_id AND c.user_id = b.x_user_id) AS own_chat,
    (SELECT s.name FROM mcp_configs s WHERE s.id = b.mcp_id AND s.user_id = b.x_user_id) AS own_server_name,
    EXISTS (SELECT 1 FROM mcp_configs s WHERE s.id = b.mcp_id AND s.user_id = b.x_user_id) AS own_server
  FROM b),
judged AS (
  SELECT o.*,
    CASE WHEN auth <> 'ok' THEN auth
         WHEN valid = false THEN 'invalid_payload'
         WHEN method = 'GET' AND route = '/chats/{chat_id}' THEN CASE WHEN own_chat THEN 'ok' ELSE 'history_no_chat' END
         WHEN method = 'POST' AND route = '/chats/{chat_id}/messages' THEN
           CASE WHEN NOT own_chat THEN 'send_no_chat'
                WHEN NOT EXISTS (SELECT 1 FROM llm_configs l WHERE l.user_id = o.x_user_id) THEN 'no_llm_config' ELSE 'ok' END
         WHEN method = 'POST' AND route = '/chats/{chat_id}/mcp/{mcp_id}' THEN
           CASE WHEN mcp_id IS NULL THEN 'link_bad_id' WHEN own_chat AND own_server THEN 'ok' ELSE 'link_not_found' END
         ELSE 'ok' END AS outcome
  FROM o)
