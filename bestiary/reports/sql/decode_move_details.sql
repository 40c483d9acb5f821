WITH moves AS (
    SELECT id, move ->> '$.move.name' AS move_name,
        [way FOR way IN json_extract(move, '$.version_group_details[*]') IF json_type(way) = 'OBJECT'] AS ways
    FROM (SELECT id, unnest(json_extract(doc, '$.moves[*]')) AS move FROM raw_documents)
    WHERE json_type(move) = 'OBJECT'
)
SELECT id, move_name,
    way ->> '$.move_learn_method.name' AS learn_method,
    way ->> '$.version_group.name' AS version_group,
    try_cast(regexp_extract(way -> 'level_learned_at', '^-?\d+$') AS INTEGER) AS level_learned_at,
    try_cast(regexp_extract(way -> 'order', '^-?\d+$') AS INTEGER) AS learn_order
FROM (SELECT id, move_name, unnest(if(len(ways) > 0, ways, [NULL])) AS way FROM moves)
