SELECT name, n_listed,
    'https://catalog.example/api/v2/creature/' || name AS plain_url,
    'https://catalog.example/api/v2/creature/' || url_encode(name) AS encoded_url
FROM listed_names
