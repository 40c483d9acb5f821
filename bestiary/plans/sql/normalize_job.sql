WITH counts AS (
    SELECT id,
        1 AS creature,
        list_count(abilities) AS abilities,
        list_count(forms) AS forms,
        list_count(game_indices) AS game_indices,
        list_sum([greatest(list_count(e.version_details), 1) FOR e IN held_items IF e IS NOT NULL]) AS held_items,
        list_sum([greatest(list_count(e.version_group_details), 1) FOR e IN moves IF e IS NOT NULL]) AS moves,
        list_count(stats) AS stats,
        list_count(types) AS types,
        list_sum([greatest(list_count(e.types), 1) FOR e IN past_types IF e IS NOT NULL]) AS past_types
    FROM (SELECT DISTINCT * FROM typed_creatures WHERE id IS NOT NULL)
    UNION ALL BY NAME
    SELECT 0 AS creature
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS n_rows, count(DISTINCT id) FILTER (n > 0) AS n_creatures
FROM counts UNPIVOT INCLUDE NULLS (n FOR table_name IN (COLUMNS(* EXCLUDE id)))
GROUP BY table_name
