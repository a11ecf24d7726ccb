-- System rows at the head of each transcript and transcript size in code points.
SELECT m.chat_id, count(*) AS messages,
       sum(CASE WHEN role = 'system' THEN 1 ELSE 0 END) AS system_rows,
       sum(CASE WHEN role = 'system' AND (f.first_other IS NULL OR m.id < f.first_other) THEN 1 ELSE 0 END)
         AS leading_system_rows,
       sum(coalesce(length(content), 0)) AS chars, max(coalesce(length(content), 0)) AS max_chars
FROM messages m
JOIN (SELECT chat_id, min(CASE WHEN role <> 'system' THEN id END) AS first_other FROM messages GROUP BY chat_id) f
  ON f.chat_id = m.chat_id
GROUP BY m.chat_id
