WITH down AS (
    SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour,
        count(*) AS n_responses,
        count(*) FILTER (status IS NULL OR status = 429 OR status >= 500) AS n_faults
    FROM (SELECT requested_at, status FROM page_log UNION ALL SELECT requested_at, status FROM detail_log)
    GROUP BY 1 HAVING n_faults >= 2 AND 2 * n_faults >= n_responses
)
SELECT min(hour) AS outage_start, max(hour) + INTERVAL 1 HOUR AS outage_end,
    sum(n_responses)::BIGINT AS n_responses, sum(n_faults)::BIGINT AS n_faults
FROM (SELECT *, epoch(hour) / 3600 - row_number() OVER (ORDER BY hour) AS island FROM down)
GROUP BY island
