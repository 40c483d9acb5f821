WITH older AS (
    SELECT id, max(weight) AS old_weight, list_distinct(flatten(list([m.move.name FOR m IN moves]))) AS old_moves
    FROM typed_creatures WHERE id IS NOT NULL GROUP BY id
), newer AS (
    SELECT id, max(weight) AS new_weight, list_distinct(flatten(list(doc ->> '$.moves[*].move.name'))) AS new_moves
    FROM raw_documents WHERE id IS NOT NULL GROUP BY id
)
SELECT id,
    CASE WHEN old_moves IS NULL THEN 'added' WHEN new_moves IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    old_weight, new_weight,
    coalesce(array_to_string([m FOR m IN list_sort(new_moves) IF m NOT IN coalesce(old_moves, [])], ','), '')
        AS moves_gained,
    coalesce(array_to_string([m FOR m IN list_sort(old_moves) IF m NOT IN coalesce(new_moves, [])], ','), '')
        AS moves_lost
FROM older FULL JOIN newer USING (id)
WHERE old_weight IS DISTINCT FROM new_weight OR list_sort(old_moves) IS DISTINCT FROM list_sort(new_moves)
