SELECT timezone('UTC', requested_at)::DATE AS request_day,
    count(*) AS n_responses,
    sum(n_rows - 1)::BIGINT AS n_copies,
    count(*) FILTER (timezone('UTC', landed_at)::DATE > timezone('UTC', requested_at)::DATE) AS n_late,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM (SELECT *, count(*) AS n_rows FROM detail_responses GROUP BY ALL)
GROUP BY request_day
