WITH loads AS (
    SELECT run_no, count(*) AS n_rows, count(DISTINCT name) AS n_names
    FROM page_entries WHERE recency_in_run = 1 GROUP BY run_no
)
SELECT runs.run_no,
    if(loads.run_no = runs.run_no, n_rows, 0) AS rows_offered,
    rows_offered > 0 AS written,
    coalesce(n_rows, (SELECT count(*) FROM catalog_listing)) AS rows_after,
    coalesce(n_names, (SELECT count(DISTINCT name) FROM catalog_listing)) AS names_after
FROM (SELECT DISTINCT run_no FROM page_log) runs ASOF LEFT JOIN loads ON runs.run_no >= loads.run_no
