SELECT name,
    count(*) FILTER (layer = 'listing') AS n_listing,
    count(*) FILTER (layer = 'raw') AS n_raw,
    count(*) FILTER (layer = 'typed') AS n_typed
FROM (
    SELECT name, 'listing' AS layer FROM catalog_listing
    UNION ALL SELECT name, 'raw' FROM raw_documents
    UNION ALL SELECT name, 'typed' FROM typed_creatures
)
GROUP BY name HAVING n_listing != n_raw OR n_raw != n_typed
