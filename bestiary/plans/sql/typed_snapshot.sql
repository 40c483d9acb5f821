WITH decisive AS (
    SELECT * FROM detail_log
    WHERE usable AND (good OR status = 404) AND requested_at < (
        SELECT min(requested_at) FROM detail_log WHERE run_no = (SELECT max(run_no) FROM detail_log)
    )
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY requested_at DESC, response_id DESC) = 1
)
SELECT decisive.name, response_id, requested_at, id, base_experience, weight, n_moves
FROM decisive JOIN decoded USING (response_id)
