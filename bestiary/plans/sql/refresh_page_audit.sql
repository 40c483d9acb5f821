WITH landed AS (
    SELECT detail_log.name, decoded.id FROM detail_log JOIN decoded USING (response_id) WHERE usable AND recency = 1
), counted AS (
    SELECT page_offset, count(*) AS n_entries,
        count(*) FILTER (NOT regexp_matches(coalesce(page_entries.name, ''), '[^ \t\r\n]')) AS n_bad_names,
        count(landed.name) AS n_documents, count(landed.name) - count(landed.id) AS n_without_id
    FROM page_entries LEFT JOIN landed ON page_entries.name = landed.name WHERE recency = 1 GROUP BY page_offset
)
SELECT page_offset,
    CASE WHEN good IS NULL THEN 'unrecorded' WHEN NOT good THEN 'failed' WHEN n_entries IS NULL THEN 'empty' ELSE 'loaded' END AS outcome,
    coalesce(n_entries, 0) AS n_entries, coalesce(n_bad_names, 0) AS n_bad_names, coalesce(n_documents, 0) AS n_documents,
    coalesce(n_entries - n_bad_names - n_documents, 0) AS n_lost, coalesce(n_without_id, 0) AS n_without_id
FROM (SELECT unnest(generate_series(0, max(page_offset), 60)) AS page_offset FROM page_log WHERE page_offset % 60 = 0)
LEFT JOIN (SELECT page_offset, good FROM page_log WHERE recency = 1) USING (page_offset)
LEFT JOIN counted USING (page_offset)
