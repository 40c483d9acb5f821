SELECT name, url, id, height, weight, is_default, species.name AS species_name
FROM catalog_listing JOIN typed_creatures USING (name) SEMI JOIN listed_names USING (name)
