SELECT run_no, url, count(*) AS n_entries, count(DISTINCT page_offset) AS n_pages,
    min(page_offset) AS first_offset, max(page_offset) AS last_offset
FROM page_entries WHERE recency_in_run = 1 AND url IS NOT NULL
GROUP BY run_no, url HAVING count(*) > 1
