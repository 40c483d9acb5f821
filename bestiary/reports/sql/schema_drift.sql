SELECT value_path AS key_path, count(DISTINCT response_id) AS n_responses,
    min(requested_at) AS first_seen_at, max(requested_at) AS last_seen_at
FROM text_values JOIN detail_log USING (response_id)
WHERE object_path IN (SELECT value_path FROM declared_paths WHERE declared = 'OBJECT')
    AND value_path NOT IN (SELECT value_path FROM declared_paths)
GROUP BY value_path
