SELECT value_path AS field_path, value_kind AS found_kind, count(*) AS n_values, count(DISTINCT text_no) AS n_documents
FROM raw_misfits GROUP BY value_path, value_kind
