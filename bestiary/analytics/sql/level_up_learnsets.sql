WITH firsts AS (
    SELECT * FROM ways_to_learn WHERE method = 'by-level' AND level IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, version_group, move_name ORDER BY level, learn_order NULLS LAST) = 1
)
SELECT id, version_group,
    string_agg(level || ':' || move_name, ',' ORDER BY level, learn_order NULLS LAST, move_name) AS learnset,
    count(*)::INTEGER AS n_moves, max(level) AS last_level
FROM firsts GROUP BY id, version_group
