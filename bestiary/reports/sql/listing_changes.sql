WITH snapshots AS (
    SELECT run_no, url, min(name) AS name FROM page_entries WHERE url IS NOT NULL GROUP BY run_no, url
), steps AS (
    SELECT run_no, lag(run_no) OVER (ORDER BY run_no) AS previous_run_no
    FROM (SELECT DISTINCT run_no FROM snapshots) QUALIFY previous_run_no IS NOT NULL
), older AS (
    SELECT steps.*, url, name AS old_name, true AS was FROM steps JOIN snapshots ON snapshots.run_no = previous_run_no
), newer AS (
    SELECT steps.*, url, name AS new_name, true AS stays FROM steps JOIN snapshots ON snapshots.run_no = steps.run_no
)
SELECT run_no, url, previous_run_no,
    CASE
        WHEN was IS NULL THEN 'added'
        WHEN stays IS NULL THEN 'removed'
        WHEN old_name IS DISTINCT FROM new_name THEN 'renamed'
    END AS change_kind,
    old_name, new_name
FROM older FULL JOIN newer USING (run_no, previous_run_no, url) WHERE change_kind IS NOT NULL
