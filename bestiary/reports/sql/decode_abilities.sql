WITH elements AS (
    SELECT id, name, generate_subscripts(list, 1)::INTEGER AS element_no, unnest(list) AS element
    FROM (SELECT id, name, json_extract(doc, '$.abilities[*]') AS list FROM raw_documents)
)
SELECT id, name, element_no,
    try_cast(regexp_extract(element -> 'slot', '^-?\d+$') AS INTEGER) AS slot,
    try_cast(regexp_extract(element -> 'is_hidden', '^(true|false)$') AS BOOLEAN) AS is_hidden,
    element ->> '$.ability.name' AS ability_name,
    element ->> '$.ability.url' AS ability_url
FROM elements WHERE json_type(element) = 'OBJECT'
