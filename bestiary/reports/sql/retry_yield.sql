WITH pooled AS (
    SELECT 'listing' AS job, attempt, good, status FROM page_log
    UNION ALL
    SELECT 'details', attempt, good, status FROM detail_log
)
SELECT job, attempt, count(*) AS n_requests, count(*) FILTER (good) AS n_good,
    count(*) FILTER (status IS NULL OR status = 429 OR status >= 500) AS n_faults,
    n_good / n_requests AS good_share
FROM pooled GROUP BY job, attempt
