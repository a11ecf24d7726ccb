-- History requests: the owned chat's messages in id order, or one empty row.
WITH {judged},
h AS (SELECT chat_id, CAST(row_number() OVER (PARTITION BY chat_id ORDER BY id) - 1 AS INTEGER) AS pos, role, content FROM messages),
q AS (SELECT request_id, chat_id, outcome FROM judged WHERE method = 'GET' AND route = '/chats/{chat_id}' AND auth = 'ok')
SELECT q.request_id, h.pos, h.role, h.content, q.outcome FROM q JOIN h ON h.chat_id = q.chat_id WHERE q.outcome = 'ok'
UNION ALL
SELECT q.request_id, NULL, NULL, NULL, q.outcome FROM q
WHERE q.outcome <> 'ok' OR NOT EXISTS (SELECT 1 FROM messages m WHERE m.chat_id = q.chat_id)
