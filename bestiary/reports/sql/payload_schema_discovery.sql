SELECT value_path, value_kind, count(*) AS n_values, count(DISTINCT text_no) AS n_documents
FROM raw_values GROUP BY value_path, value_kind
