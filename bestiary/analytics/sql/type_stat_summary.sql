SELECT type_name, stat_name, count(*) AS n_creatures, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value, median(value::DOUBLE) AS median_value
FROM stat_values
JOIN (SELECT id, type_name FROM creature_types UNION ALL SELECT id, NULL FROM rated) USING (id)
SEMI JOIN rated USING (id)
GROUP BY type_name, stat_name
