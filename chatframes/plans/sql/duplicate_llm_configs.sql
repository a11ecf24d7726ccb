-- Configs saved more than once by one owner with identical settings.
SELECT min(id) AS first_id, user_id, name, model, count(*) AS copies
FROM llm_configs
GROUP BY user_id, name, base_url, api_key, model, folder_id
HAVING count(*) >= 2
