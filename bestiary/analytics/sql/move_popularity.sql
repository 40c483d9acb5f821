SELECT version_group, move_name, count(DISTINCT id) AS n_creatures, count(DISTINCT method) AS n_methods,
    n_creatures / any_value(n_in_group) AS creature_share,
    rank() OVER (PARTITION BY version_group ORDER BY n_creatures DESC)::INTEGER AS popularity_rank
FROM ways_to_learn
JOIN (SELECT version_group, count(DISTINCT id) AS n_in_group FROM ways_to_learn GROUP BY 1) USING (version_group)
GROUP BY version_group, move_name
