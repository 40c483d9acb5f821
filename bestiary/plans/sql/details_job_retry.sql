WITH last_run AS (
    SELECT * FROM detail_log QUALIFY run_no = max(run_no) OVER (PARTITION BY name)
), numbered AS (
    SELECT *,
        row_number() OVER in_time AS n_requests,
        count(*) FILTER (NOT fault) OVER (in_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n_settled
    FROM last_run WINDOW in_time AS (PARTITION BY name ORDER BY requested_at, response_id)
), final AS (
    SELECT * FROM numbered WHERE n_requests <= 3 AND n_settled = 0
    QUALIFY n_requests = max(n_requests) OVER (PARTITION BY name)
)
SELECT name, coalesce(n_requests, 0)::INTEGER AS n_requests, response_id,
    CASE
        WHEN response_id IS NULL THEN 'unanswered'
        WHEN good THEN 'landed'
        WHEN fault THEN 'gave_up'
        ELSE 'rejected'
    END AS outcome
FROM listed_names LEFT JOIN final USING (name)
