WITH RECURSIVE
-- Each response once. `recency` is 1 for the latest response of its offset or name.
page_log AS (
    SELECT *,
        coalesce(status < 400 AND len(json_keys(try_cast(body AS JSON))) > 0, false) AS good,
        if(good, try_cast(body AS JSON), NULL) AS envelope,
        if(json_type(envelope, '$.results') = 'ARRAY', json_extract(envelope, '$.results[*]'), NULL) AS results,
        row_number() OVER (PARTITION BY page_offset ORDER BY requested_at DESC, response_id DESC) AS recency,
        row_number() OVER (
            PARTITION BY run_no, page_offset ORDER BY requested_at DESC, response_id DESC
        ) AS recency_in_run
    FROM (SELECT DISTINCT * FROM page_responses)
),
detail_log AS (
    SELECT *,
        coalesce(status < 400 AND len(json_keys(try_cast(body AS JSON))) > 0, false) AS good,
        status IS NULL OR status = 429 OR status >= 500 AS fault,
        coalesce(regexp_matches(name, '[^ \t\r\n]'), false) AS usable,
        row_number() OVER (PARTITION BY name ORDER BY requested_at DESC, response_id DESC) AS recency
    FROM (SELECT DISTINCT * FROM detail_responses)
),
page_entries AS (
    SELECT *,
        entry ->> 'name' AS name,
        entry ->> 'url' AS url,
        coalesce(regexp_matches(name, '[^ \t\r\n]'), false) AS usable
    FROM (
        SELECT response_id, run_no, page_offset, requested_at, recency, recency_in_run,
            generate_subscripts(results, 1)::INTEGER AS entry_no, unnest(results) AS entry
        FROM page_log
    )
),
listed_names AS (
    SELECT name, count(*) AS n_listed FROM catalog_listing WHERE regexp_matches(name, '[^ \t\r\n]') GROUP BY name
),

-- The document schema as a sample document, and as paths with the JSON kind that fits each.
document_sample AS (
    SELECT '{
        "id": 0, "name": "", "base_experience": 0, "height": 0, "weight": 0, "order": 0,
        "is_default": true, "location_area_encounters": "",
        "abilities": [{"is_hidden": true, "slot": 0, "ability": LINK}],
        "forms": [LINK],
        "game_indices": [{"game_index": 0, "version": LINK}],
        "held_items": [{"item": LINK, "version_details": [{"version": LINK, "rarity": 0}]}],
        "moves": [{"move": LINK, "version_group_details": [
            {"move_learn_method": LINK, "version_group": LINK, "level_learned_at": 0, "order": 0}]}],
        "stats": [{"stat": LINK, "effort": 0, "base_stat": 0}],
        "types": [{"slot": 0, "type": LINK}],
        "past_types": [{"generation": LINK, "types": [{"slot": 0, "type": LINK}]}],
        "species": LINK,
        "sprites": {FRONT, "back_default": "", "back_shiny": "", "back_female": "", "back_shiny_female": "",
            "other": {"dream_world": {FRONT}, "home": {FRONT}, "official-artwork": {FRONT}, "showdown": {FRONT}}},
        "cries": {"latest": "", "legacy": ""}
    }' AS outline,
    outline
        .replace('LINK', '{"name": "", "url": ""}')
        .replace('FRONT', '"front_default": "", "front_shiny": "", "front_female": "", "front_shiny_female": ""')
        AS sample
),
declared_paths AS (
    SELECT regexp_replace(fullkey[3:], '\[\d+\]', '[]', 'g').replace('"', '') AS value_path, type AS declared
    FROM document_sample, json_tree(sample)
),

-- Raw rows (with a null response_id) and good detail responses, numbered by text_no. Ints and
-- booleans are read from the value's JSON text, so that "7" and 7.0 do not fit.
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, *,
        if(json_type(try_cast(data AS JSON)) = 'OBJECT', try_cast(data AS JSON), NULL) AS doc
    FROM (
        SELECT NULL::BIGINT AS response_id, data FROM raw_details
        UNION ALL
        SELECT response_id, body FROM detail_log WHERE good
    )
),
decoded AS (
    SELECT *,
        try_cast(regexp_extract(doc -> 'id', '^-?\d+$') AS INTEGER) AS id,
        doc ->> 'name' AS name,
        try_cast(regexp_extract(doc -> 'base_experience', '^-?\d+$') AS INTEGER) AS base_experience,
        try_cast(regexp_extract(doc -> 'height', '^-?\d+$') AS INTEGER) AS height,
        try_cast(regexp_extract(doc -> 'weight', '^-?\d+$') AS INTEGER) AS weight,
        try_cast(regexp_extract(doc -> 'order', '^-?\d+$') AS INTEGER) AS sort_order,
        try_cast(regexp_extract(doc -> 'is_default', '^(true|false)$') AS BOOLEAN) AS is_default,
        doc ->> '$.species.name' AS species_name,
        if(json_type(doc, 'abilities') = 'ARRAY', json_array_length(doc, 'abilities'), NULL)::INTEGER AS n_abilities,
        if(json_type(doc, 'moves') = 'ARRAY', json_array_length(doc, 'moves'), NULL)::INTEGER AS n_moves
    FROM texts
),
raw_documents AS (SELECT * FROM decoded WHERE response_id IS NULL),

-- Every value of those texts, at any depth. `object_path` is set for the members of an object.
text_values AS (
    SELECT text_no, response_id, NULL::VARCHAR AS object_path, '' AS value_path, doc AS value FROM texts
    UNION ALL
    SELECT text_no, response_id,
        if(json_type(value) = 'OBJECT', value_path, NULL),
        unnest(
            [concat_ws('.', nullif(value_path, ''), key) FOR key IN json_keys(value)]
            || [value_path || '[]' FOR element IN json_extract(value, '$[*]')]
        ),
        unnest(json_extract(value, '$.*') || json_extract(value, '$[*]'))
    FROM text_values
),
raw_values AS (
    SELECT text_no, value_path, value, json_type(value) AS type,
        CASE
            WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type)
        END AS value_kind
    FROM text_values WHERE response_id IS NULL AND value_path != ''
),
raw_misfits AS (
    SELECT * FROM raw_values JOIN declared_paths USING (value_path)
    WHERE value_kind != 'null' AND CASE declared
        WHEN 'VARCHAR' THEN false
        WHEN 'UBIGINT' THEN try_cast(regexp_extract(value, '^-?\d+$') AS INTEGER) IS NULL
        ELSE type != declared
    END
),

-- The typed table pooled by id.
stat_values AS (
    SELECT id, s.stat.name AS stat_name, max(s.base_stat) AS value
    FROM (SELECT id, unnest(stats) AS s FROM typed_creatures)
    WHERE id IS NOT NULL AND s.stat.name IN ('vigor', 'might', 'guard', 'focus', 'ward', 'pace')
    GROUP BY 1, 2
),
rated AS (
    SELECT id, sum(value)::BIGINT AS stat_total, map(list(stat_name), list(value)) AS stat
    FROM stat_values GROUP BY id HAVING count(value) = 6
),
creature_types AS (
    SELECT DISTINCT id, t.type.name AS type_name
    FROM (SELECT id, unnest(types) AS t FROM typed_creatures)
    WHERE id IS NOT NULL AND type_name IS NOT NULL
),
creature_moves AS (
    SELECT DISTINCT id, m.move.name AS move_name
    FROM (SELECT id, unnest(moves) AS m FROM typed_creatures)
    WHERE id IS NOT NULL AND move_name IS NOT NULL
),
ways_to_learn AS (
    SELECT id, move_name, way.version_group.name AS version_group, way.move_learn_method.name AS method,
        way.level_learned_at AS level, way."order" AS learn_order
    FROM (
        SELECT id, m.move.name AS move_name, unnest(m.version_group_details) AS way
        FROM (SELECT id, unnest(moves) AS m FROM typed_creatures)
    )
    WHERE id IS NOT NULL AND move_name IS NOT NULL AND way.version_group.name IS NOT NULL
),
similar_creatures AS (
    WITH sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM creature_moves)
    SELECT a.id AS id_a, b.id AS id_b, count(*)::INTEGER AS n_shared, (a.size + b.size - count(*))::INTEGER AS n_either
    FROM sized a JOIN sized b ON a.move_name = b.move_name AND a.id < b.id
    WHERE a.size >= 5 AND b.size >= 5
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 5 * n_shared >= 4 * n_either
)
