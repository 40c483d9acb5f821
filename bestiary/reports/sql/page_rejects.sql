SELECT response_id, run_no, page_offset, status,
    CASE
        WHEN status IS NULL THEN 'no_answer'
        WHEN status >= 400 THEN 'http_error'
        WHEN NOT coalesce(regexp_matches(body, '[^ \t\r\n]'), false) THEN 'empty_body'
        WHEN json_type(try_cast(body AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN results IS NULL THEN 'no_results'
    END AS reason,
    bool_or(results IS NOT NULL) OVER (PARTITION BY run_no, page_offset) AS recovered
FROM page_log QUALIFY reason IS NOT NULL
