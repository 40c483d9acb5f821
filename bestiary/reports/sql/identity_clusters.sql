WITH RECURSIVE named AS (
    SELECT * FROM (SELECT name, url FROM catalog_listing UNION SELECT name, url FROM page_entries)
    WHERE regexp_matches(name, '[^ \t\r\n]') AND regexp_matches(url, '[^ \t\r\n]')
), reach AS (
    SELECT name, name AS other FROM named
    UNION
    SELECT reach.name, b.name FROM reach JOIN named a ON a.name = other JOIN named b ON b.url = a.url
)
SELECT reach.name, min(other) AS cluster_name, count(DISTINCT other) AS n_names, count(DISTINCT url) AS n_urls
FROM reach JOIN named ON named.name = other GROUP BY reach.name
