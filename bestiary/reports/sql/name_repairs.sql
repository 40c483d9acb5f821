WITH working AS (
    SELECT name, max(requested_at) AS last_good_at FROM detail_log WHERE good AND usable GROUP BY name
)
SELECT listed.name, n_listed, first(working.name ORDER BY last_good_at DESC, working.name DESC) AS repaired_name
FROM listed_names AS listed
JOIN working
    ON nfc_normalize(lower(trim(listed.name, e' \t\r\n'))) = nfc_normalize(lower(trim(working.name, e' \t\r\n')))
WHERE listed.name NOT IN (SELECT name FROM working)
GROUP BY listed.name, n_listed
