SELECT id, name, base_experience, height, weight, is_default, species_name, n_moves FROM raw_documents
