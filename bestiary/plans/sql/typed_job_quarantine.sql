SELECT data,
    CASE
        WHEN NOT coalesce(regexp_matches(data, '[^ \t\r\n]'), false) THEN 'empty'
        WHEN doc IS NULL THEN 'malformed'
        ELSE 'misfit'
    END AS reason,
    id, name
FROM raw_documents WHERE doc IS NULL OR text_no IN (SELECT text_no FROM raw_misfits)
