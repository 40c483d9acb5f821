SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS window_start,
    count(*) AS n_responses,
    count(*) FILTER (good) AS n_good,
    count(*) FILTER (status = 404) AS n_not_found,
    count(*) FILTER (fault) AS n_faults,
    avg(elapsed_ms) AS mean_elapsed_ms,
    max(elapsed_ms) AS max_elapsed_ms
FROM detail_log GROUP BY window_start
