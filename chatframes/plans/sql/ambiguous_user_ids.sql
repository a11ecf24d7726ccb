-- Owner strings that parse to the same 64-bit integer as another owner string.
WITH u AS (SELECT user_id, count(*) AS rows FROM (
             SELECT user_id FROM llm_configs UNION ALL SELECT user_id FROM mcp_configs UNION ALL SELECT user_id FROM chats)
           WHERE regexp_full_match(user_id, '\s*[+-]?[0-9]+\s*') GROUP BY user_id),
v AS (SELECT TRY_CAST(trim(user_id) AS BIGINT) AS value, user_id, rows FROM u)
SELECT value, user_id, rows FROM v
WHERE value IS NOT NULL AND value IN (SELECT value FROM v WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2)
