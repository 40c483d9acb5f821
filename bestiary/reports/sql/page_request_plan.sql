WITH offsets AS (
    SELECT unnest(range(0, max(try_cast(regexp_extract(envelope -> 'count', '^-?\d+$') AS INTEGER)), 60)) AS page_offset
    FROM page_log
)
SELECT page_offset,
    'https://catalog.example/api/v2/creature/?limit=60&offset=' || page_offset AS request_url,
    max(requested_at) FILTER (good) AS last_good_at,
    count(*) FILTER (recency = 1 AND len(results) > 0) = 0 AS needs_fetch
FROM offsets LEFT JOIN page_log USING (page_offset) GROUP BY page_offset
