WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY run_no, page_offset) AS n_requests,
        coalesce(len(results), 0)::INTEGER AS n_entries
    FROM page_log
)
SELECT run_no, page_offset, n_requests, n_entries, n_entries < page_limit AS is_short,
    sum(n_entries) OVER (PARTITION BY run_no ORDER BY page_offset)::BIGINT AS entries_so_far
FROM counted WHERE recency_in_run = 1
