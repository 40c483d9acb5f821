SELECT type_name, row_number() OVER (PARTITION BY type_name ORDER BY stat_total DESC, id)::INTEGER AS place,
    id, name, stat_total
FROM rated JOIN creature_types USING (id)
JOIN (SELECT id, min(name) AS name FROM typed_creatures GROUP BY id) USING (id)
QUALIFY place <= 10
