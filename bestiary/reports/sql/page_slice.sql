SELECT row_number() OVER (ORDER BY name NULLS LAST, url NULLS LAST) AS row_no, name, url
FROM catalog_listing QUALIFY row_no BETWEEN 31 AND 90
