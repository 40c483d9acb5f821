WITH last_good AS (
    SELECT name, min(recency) AS good_recency, max(requested_at) AS last_good_at
    FROM detail_log WHERE good GROUP BY name
), asked AS (
    SELECT name, count(*) AS n_responses FROM detail_log GROUP BY name
)
SELECT name, last_good_at,
    ((SELECT epoch_us(max(requested_at)) FROM detail_log) - epoch_us(last_good_at)) // 3600000000 AS age_hours,
    coalesce(good_recency - 1, n_responses, 0) AS n_failed_since
FROM listed_names LEFT JOIN last_good USING (name) LEFT JOIN asked USING (name)
