WITH RECURSIVE nodes AS (
    SELECT run_no, page_offset, count(*) OVER (PARTITION BY run_no) AS n_pages,
        try_cast(regexp_extract(envelope ->> 'next', 'offset=([0-9]{1,18})$', 1) AS BIGINT) AS link
    FROM page_log WHERE recency_in_run = 1 AND good
), walk AS (
    SELECT run_no, page_offset, n_pages, page_offset AS reached, link, 0::BIGINT AS hops FROM nodes
    UNION ALL
    SELECT walk.run_no, walk.page_offset, walk.n_pages, nodes.page_offset, nodes.link, hops + 1
    FROM walk JOIN nodes ON nodes.run_no = walk.run_no AND nodes.page_offset = walk.link
    WHERE hops < walk.n_pages
)
SELECT run_no, page_offset,
    if(hops < n_pages, reached, NULL) AS end_offset, if(hops < n_pages, hops, NULL) AS n_hops, hops = n_pages AS loops
FROM walk QUALIFY hops = max(hops) OVER (PARTITION BY run_no, page_offset)
