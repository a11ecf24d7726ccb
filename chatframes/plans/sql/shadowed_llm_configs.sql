-- Configs never used because their owner has one with a lower id.
SELECT id, user_id, name, model, used_id
FROM (SELECT *, min(id) OVER (PARTITION BY user_id) AS used_id FROM llm_configs)
WHERE id <> used_id
