WITH forms AS (
    SELECT id, stat_total, min(species.url) AS species_url, bool_or(is_default) AS is_default,
        list_distinct(flatten(list([m.move.name FOR m IN moves]))) AS moves
    FROM typed_creatures JOIN rated USING (id) GROUP BY id, stat_total
), bases AS (
    SELECT * FROM forms WHERE is_default QUALIFY id = min(id) OVER (PARTITION BY species_url)
)
SELECT form.id, species_url, base.id AS base_id, form.stat_total - base.stat_total AS total_delta,
    len([m FOR m IN form.moves IF m NOT IN base.moves])::INTEGER AS n_moves_gained,
    len([m FOR m IN base.moves IF m NOT IN form.moves])::INTEGER AS n_moves_lost
FROM forms form JOIN bases base USING (species_url) WHERE NOT form.is_default
