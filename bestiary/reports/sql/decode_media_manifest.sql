SELECT DISTINCT id, value_path AS slot_path, value ->> '$' AS url
FROM raw_values JOIN declared_paths USING (value_path) JOIN raw_documents USING (text_no)
WHERE declared = 'VARCHAR' AND regexp_matches(value_path, '^(sprites|cries)\.') AND regexp_matches(url, '[^ \t\r\n]')
