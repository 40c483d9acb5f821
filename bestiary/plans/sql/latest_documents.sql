SELECT name, response_id, requested_at, body, count(*) OVER (PARTITION BY name) AS n_good
FROM detail_log WHERE good AND usable
QUALIFY recency = min(recency) OVER (PARTITION BY name)
