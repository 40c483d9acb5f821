WITH counted AS (SELECT *, count(*) OVER (PARTITION BY move_name) AS n FROM creature_moves)
SELECT a.move_name AS move_a, b.move_name AS move_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(DISTINCT id) FROM creature_moves) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.id = b.id AND a.move_name < b.move_name
GROUP BY a.move_name, b.move_name, a.n, b.n HAVING count(*) >= 3
