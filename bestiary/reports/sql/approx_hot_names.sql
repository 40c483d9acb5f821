SELECT name, count(*) AS est_requests FROM detail_log WHERE name IS NOT NULL
GROUP BY name HAVING 100 * count(*) >= (SELECT count(name) FROM detail_log)
