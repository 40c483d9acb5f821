WITH holders AS (
    SELECT id, item_name, detail.version.name AS version_name, max(detail.rarity) AS rarity
    FROM (
        SELECT id, held.item.name AS item_name, unnest(held.version_details) AS detail
        FROM (SELECT id, unnest(held_items) AS held FROM typed_creatures)
    )
    GROUP BY ALL
)
SELECT item_name, version_name, count(*) AS n_holders, avg(rarity) AS mean_rarity, max(rarity) AS best_rarity,
    first(id ORDER BY rarity DESC, id) AS best_id
FROM holders WHERE COLUMNS(*) IS NOT NULL GROUP BY item_name, version_name
