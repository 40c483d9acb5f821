SELECT listing.name, url,
    CASE
        WHEN NOT coalesce(regexp_matches(listing.name, '[^ \t\r\n]'), false) THEN 'bad_name'
        WHEN response_id IS NULL THEN 'never_asked'
        WHEN status IS NULL THEN 'no_answer'
        WHEN status = 404 THEN 'not_found'
        WHEN status >= 400 THEN 'http_error'
        ELSE 'bad_body'
    END AS reason,
    response_id, status
FROM catalog_listing listing LEFT JOIN detail_log answer ON answer.name = listing.name AND usable AND recency = 1
WHERE good IS NOT true
