WITH stored AS (
    SELECT url, min(name) AS stored_name, true AS is_stored FROM catalog_listing WHERE url IS NOT NULL GROUP BY url
), sighted AS (
    SELECT url,
        last(name ORDER BY requested_at, response_id, entry_no) FILTER (usable) AS sighted_name,
        min(requested_at) AS first_seen_at,
        max(requested_at) AS last_seen_at
    FROM page_entries WHERE url IS NOT NULL GROUP BY url
)
SELECT url, coalesce(sighted_name, stored_name) AS name, first_seen_at, last_seen_at,
    CASE
        WHEN is_stored IS NULL THEN 'inserted'
        WHEN name IS DISTINCT FROM stored_name THEN 'updated'
        ELSE 'kept'
    END AS action
FROM stored FULL JOIN sighted USING (url)
