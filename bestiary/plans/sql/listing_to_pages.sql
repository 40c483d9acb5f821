SELECT place // 60 * 60 AS page_offset, (place % 60 + 1)::INTEGER AS entry_no, name, url
FROM (SELECT *, row_number() OVER (ORDER BY name NULLS LAST, url NULLS LAST) - 1 AS place FROM catalog_listing)
