WITH sources AS (
    SELECT decoded.* FROM decoded JOIN detail_log USING (response_id) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY requested_at DESC, response_id DESC) = 1
)
SELECT id::BIGINT AS id, name, base_experience, weight, sort_order, n_moves,
    if(id IN (SELECT id FROM typed_creatures), 'updated', 'inserted') AS action, response_id
FROM sources
UNION ALL
SELECT id, name, base_experience, weight, sort_order, len(moves)::INTEGER, 'kept', NULL
FROM typed_creatures ANTI JOIN sources USING (id)
