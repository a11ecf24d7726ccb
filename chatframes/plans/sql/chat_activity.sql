-- Per chat: requests naming it, admitted sends, runs, stored messages and the last request time.
WITH {judged}
SELECT c.id AS chat_id,
       (SELECT count(*) FROM judged j WHERE j.chat_id = c.id) AS requests,
       (SELECT count(*) FROM judged j WHERE j.chat_id = c.id AND j.method = 'POST' AND j.route = '/chats/{chat_id}/messages'
          AND j.outcome = 'ok') AS sends_ok,
       (SELECT count(*) FROM agent_runs a WHERE a.chat_id = c.id) AS runs,
       (SELECT count(*) FROM messages m WHERE m.chat_id = c.id) AS stored_messages,
       (SELECT max(ts) FROM judged j WHERE j.chat_id = c.id) AS last_request_ts
FROM chats c
