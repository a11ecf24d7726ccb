-- Requests per hour, route and outcome.
WITH {judged}
SELECT date_trunc('hour', ts) AS hour, route, outcome, count(*) AS requests FROM judged GROUP BY 1, 2, 3
