WITH requests AS (
    SELECT 'listing' AS job, run_no, recency_in_run = 1 AS is_answer, good, len(results) AS n_rows FROM page_log
    UNION ALL
    SELECT 'details', run_no, recency = min(recency) OVER (PARTITION BY run_no, name), good, 1
    FROM detail_log WHERE usable AND run_no IS NOT NULL
)
SELECT job, run_no,
    count(*) AS n_requests,
    count(*) FILTER (is_answer) AS n_keys,
    count(*) FILTER (is_answer AND NOT good) AS n_lost,
    coalesce(sum(n_rows) FILTER (is_answer AND good), 0)::BIGINT AS n_collected
FROM requests GROUP BY job, run_no
