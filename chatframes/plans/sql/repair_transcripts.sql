SELECT chat_id, CAST(row_number() OVER (PARTITION BY chat_id ORDER BY id) - 1 AS INTEGER) AS pos, id, role, content
FROM (SELECT *, row_number() OVER (PARTITION BY chat_id, role ORDER BY id) AS nth FROM messages)
WHERE NOT (role = 'system' AND nth > 1) AND role <> 'tool' AND NOT (role = 'assistant' AND content IS NULL)
