WITH decisive AS (
    SELECT * FROM detail_log WHERE usable AND (good OR status = 404)
    QUALIFY recency = min(recency) OVER (PARTITION BY name)
)
SELECT decisive.name, response_id, requested_at, id, base_experience, weight
FROM decisive JOIN decoded USING (response_id)
