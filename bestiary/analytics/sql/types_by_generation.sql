WITH generations AS (
    SELECT DISTINCT try_cast(regexp_extract(url, '^/generation/([0-9]{1,9})/$', 1) AS INTEGER) AS generation_no
    FROM named_resources WHERE kind = 'generation' AND generation_no IS NOT NULL
), rows AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, id, types, past_types FROM typed_creatures WHERE id IS NOT NULL
), eras AS (
    SELECT row_no, index, past.types,
        try_cast(regexp_extract(past.generation.url, '^/generation/([0-9]{1,9})/$', 1) AS INTEGER) AS until
    FROM (SELECT row_no, generate_subscripts(past_types, 1) AS index, unnest(past_types) AS past FROM rows)
), chosen AS (
    SELECT id, generation_no, until IS NOT NULL AS is_past, if(is_past, eras.types, rows.types) AS slots
    FROM rows JOIN generations ON true LEFT JOIN eras ON eras.row_no = rows.row_no AND until >= generation_no
    QUALIFY row_number() OVER (PARTITION BY rows.row_no, generation_no ORDER BY until, index) = 1
)
SELECT DISTINCT id, generation_no,
    (
        SELECT coalesce(string_agg(one.type.name, '/' ORDER BY one.slot NULLS LAST, one.type.name), '')
        FROM (SELECT unnest(slots) AS one)
    ) AS type_names,
    is_past
FROM chosen
