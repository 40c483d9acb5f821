SELECT name, sha256(body) AS body_sha256,
    min(requested_at) AS first_seen_at, max(requested_at) AS last_seen_at, count(*) AS n_responses
FROM detail_log WHERE good AND usable GROUP BY ALL
