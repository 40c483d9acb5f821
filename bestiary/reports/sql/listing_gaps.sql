WITH listed AS (
    SELECT run_no, page_offset, url FROM page_entries WHERE url IS NOT NULL
), missed AS (
    SELECT run_no, url
    FROM (SELECT url, min(run_no) AS first_run, max(run_no) AS last_run FROM listed GROUP BY url)
    JOIN (SELECT DISTINCT run_no FROM listed) ON run_no BETWEEN first_run AND last_run
    EXCEPT SELECT run_no, url FROM listed
), placed AS (
    SELECT missed.run_no, missed.url, first(page_offset ORDER BY listed.run_no DESC, page_offset) AS page_offset
    FROM missed JOIN listed ON listed.url = missed.url AND listed.run_no < missed.run_no
    GROUP BY 1, 2
)
SELECT run_no, url, page_offset, coalesce(cause, 'page_lost') AS cause
FROM placed LEFT JOIN (SELECT DISTINCT run_no, page_offset, 'skipped' AS cause FROM listed) USING (run_no, page_offset)
