WITH points AS (
    SELECT id, stat['vigor'] AS vigor, stat['might'] AS might, stat['guard'] AS guard,
        stat['focus'] AS focus, stat['ward'] AS ward, stat['pace'] AS pace, stat_total
    FROM rated
)
SELECT * EXCLUDE stat_total FROM points own
WHERE NOT EXISTS (
    SELECT 1 FROM points
    WHERE vigor >= own.vigor AND might >= own.might AND guard >= own.guard
        AND focus >= own.focus AND ward >= own.ward AND pace >= own.pace AND stat_total > own.stat_total
)
