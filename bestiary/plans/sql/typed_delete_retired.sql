WITH last_good AS (
    SELECT name, min(recency) AS good_recency, max(requested_at) AS last_good_at
    FROM detail_log WHERE good GROUP BY name
), retired AS (
    SELECT name, last_good_at, min(requested_at) AS gone_since
    FROM detail_log LEFT JOIN last_good USING (name)
    WHERE status = 404 AND (good_recency IS NULL OR recency < good_recency)
    GROUP BY name, last_good_at
)
SELECT id, name, last_good_at, gone_since FROM typed_creatures JOIN retired USING (name)
