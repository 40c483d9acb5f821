SELECT id_a, id_b, n_shared, n_either FROM similar_creatures
