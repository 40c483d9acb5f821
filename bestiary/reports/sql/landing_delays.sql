WITH pooled AS (
    SELECT 'listing' AS job, requested_at, landed_at FROM page_log
    UNION ALL
    SELECT 'details', requested_at, landed_at FROM detail_log
)
SELECT job, wait_minutes,
    count(*) FILTER (epoch_us(landed_at) - epoch_us(requested_at) > wait_minutes::BIGINT * 60000000) AS n_missing,
    1 - n_missing / count(*) AS share_landed
FROM (SELECT *, unnest([1, 10, 60, 360, 1440, 4320, 10080]) AS wait_minutes FROM pooled)
GROUP BY job, wait_minutes
