WITH RECURSIVE links AS (
    SELECT id_a, id_b FROM similar_creatures UNION ALL SELECT id_b, id_a FROM similar_creatures
), reach AS (
    SELECT id, id AS other FROM typed_creatures WHERE id IS NOT NULL
    UNION
    SELECT id, id_b FROM reach JOIN links ON id_a = other
)
SELECT id, min(other) AS family_id, count(*) AS family_size FROM reach GROUP BY id
