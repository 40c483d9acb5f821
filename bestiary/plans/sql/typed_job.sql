WITH lengths AS (
    SELECT text_no, map(list(value_path), list(json_array_length(value)::INTEGER)) AS n
    FROM raw_values WHERE value_kind = 'array' AND regexp_full_match(value_path, '\w+')
        AND list_has_all(['OBJECT', 'NULL'], json_type(value, '$[*]'))
    GROUP BY text_no
)
SELECT id, name, base_experience, height, weight, sort_order, is_default,
    doc ->> 'location_area_encounters' AS location_area_encounters,
    species_name,
    doc ->> '$.sprites.other."official-artwork".front_default' AS artwork_url,
    doc ->> '$.cries.latest' AS cry_url,
    n['abilities'] AS n_abilities, n['forms'] AS n_forms, n['game_indices'] AS n_game_indices, n['held_items'] AS n_held_items,
    n['moves'] AS n_moves, n['stats'] AS n_stats, n['types'] AS n_types, n['past_types'] AS n_past_types
FROM raw_documents LEFT JOIN lengths USING (text_no)
