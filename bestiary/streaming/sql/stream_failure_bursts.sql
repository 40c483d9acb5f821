WITH failures AS (
    SELECT name, requested_at,
        requested_at > lag(requested_at) OVER (PARTITION BY name ORDER BY requested_at) + INTERVAL 10 MINUTE AS is_apart
    FROM detail_log WHERE NOT good AND name IS NOT NULL
)
SELECT name, min(requested_at) AS burst_start, max(requested_at) AS burst_end, count(*) AS n_failures
FROM (SELECT *, count(*) FILTER (is_apart) OVER (PARTITION BY name ORDER BY requested_at) AS burst_no FROM failures)
GROUP BY name, burst_no
