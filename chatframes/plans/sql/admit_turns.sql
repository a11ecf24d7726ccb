-- Send requests with their verdict and, when admitted, the caller's first config and the message.
WITH {judged}
SELECT j.request_id, j.chat_id, j.x_user_id AS user_id, j.outcome,
       CASE WHEN j.outcome = 'ok' THEN c.id END AS config_id, CASE WHEN j.outcome = 'ok' THEN c.model END AS model,
       CASE WHEN j.outcome = 'ok' THEN c.base_url END AS base_url,
       CASE WHEN j.outcome = 'ok' THEN c.folder_id END AS folder_id,
       CASE WHEN j.outcome = 'ok' THEN c.model_uri END AS model_uri,
       CASE WHEN j.outcome = 'ok' THEN json_extract_string(j.obj, '$.message') END AS message
FROM judged j LEFT JOIN cfg c ON c.user_id = j.x_user_id
WHERE j.method = 'POST' AND j.route = '/chats/{chat_id}/messages'
