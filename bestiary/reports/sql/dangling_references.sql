WITH uses AS (
    SELECT creature.id, value ->> 'url' AS url, value ->> 'name' AS name
    FROM typed_creatures creature, json_tree(to_json(creature))
    WHERE json_keys(value) = ['name', 'url'] AND NOT regexp_matches(fullkey, '^\$\.(species|forms)')
)
SELECT uses.url, uses.name,
    CASE
        WHEN uses.url IS NULL THEN 'no_url'
        WHEN known.url IS NULL THEN 'unknown_url'
        WHEN uses.name IS DISTINCT FROM known.name THEN 'name_differs'
    END AS problem,
    known.name AS index_name, count(*) AS n_uses, count(DISTINCT id) AS n_creatures
FROM uses LEFT JOIN named_resources known ON known.url = uses.url
WHERE problem IS NOT NULL GROUP BY ALL
