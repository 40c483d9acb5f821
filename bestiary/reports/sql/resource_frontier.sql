WITH uses AS (
    SELECT id, value ->> 'name' AS link_name, value ->> 'url' AS url
    FROM raw_values JOIN raw_documents USING (text_no)
    WHERE value_path || '.url' IN (SELECT value_path FROM declared_paths)
)
SELECT url,
    nullif(regexp_extract(url, '^/([^/]+)/[0-9]{1,18}/$', 1), '') AS kind,
    try_cast(regexp_extract(url, '^/[^/]+/([0-9]{1,18})/$', 1) AS BIGINT) AS resource_no,
    min(link_name) AS name, count(*) AS n_uses, count(DISTINCT id) AS n_creatures
FROM uses WHERE url IS NOT NULL GROUP BY url
