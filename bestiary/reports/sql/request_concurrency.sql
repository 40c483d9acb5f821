WITH pooled AS (
    SELECT 'listing' AS job, epoch_us(requested_at) AS sent, elapsed_ms FROM page_log
    UNION ALL
    SELECT 'details', epoch_us(requested_at) AS sent, elapsed_ms FROM detail_log
), steps AS (
    SELECT unnest([sent, sent + greatest(1000 * elapsed_ms::BIGINT, 1)]) AS instant, unnest([1, -1]) AS step
    FROM pooled
)
SELECT to_timestamp(floor(instant / 3600000000) * 3600) AS hour_start, count(*) AS n_requests,
    max(in_flight)::BIGINT AS peak_in_flight
FROM (SELECT *, sum(step) OVER (ORDER BY instant) AS in_flight FROM steps)
WHERE step = 1 GROUP BY hour_start
