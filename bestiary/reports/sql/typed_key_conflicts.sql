WITH rows AS (
    SELECT id, to_json(creature) AS state FROM typed_creatures creature WHERE id IS NOT NULL
), differing AS (
    SELECT rows.id, key FROM rows, json_each(state) GROUP BY ALL HAVING count(DISTINCT coalesce(value, 'null')) > 1
)
SELECT id, count(*) AS n_rows, count(DISTINCT state) AS n_states,
    (SELECT coalesce(string_agg(key, ',' ORDER BY key), '') FROM differing WHERE differing.id = rows.id)
        AS differing_columns
FROM rows GROUP BY id HAVING count(*) > 1
