-- The lowest-id config of every owner, with the model address it is called with.
SELECT user_id, id, name, base_url, model, folder_id,
       CASE WHEN folder_id IS NOT NULL AND folder_id <> '' THEN 'gpt://' || folder_id || '/' || model ELSE model END
         AS model_uri
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY id) AS rn FROM llm_configs)
WHERE rn = 1
