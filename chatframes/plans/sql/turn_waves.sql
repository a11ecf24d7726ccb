-- Admitted send requests ranked within their chat by time, then request id.
WITH {judged}
SELECT request_id, chat_id, ts, CAST(row_number() OVER (PARTITION BY chat_id ORDER BY ts, request_id) AS INTEGER) AS wave
FROM judged WHERE method = 'POST' AND route = '/chats/{chat_id}/messages' AND outcome = 'ok'
