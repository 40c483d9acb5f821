SELECT id, decoded.name, base_experience, height, weight, is_default, species_name, n_abilities, n_moves
FROM page_entries entry
JOIN detail_log answer ON answer.name = entry.name AND answer.recency = 1
JOIN decoded ON decoded.response_id = answer.response_id
WHERE entry.recency = 1 AND entry.usable AND page_offset >= 0 AND page_offset % 60 = 0
