WITH elements AS (
    SELECT text_no, element ->> '$.stat.name' AS stat,
        try_cast(regexp_extract(element -> 'base_stat', '^-?\d+$') AS INTEGER) AS value,
        try_cast(regexp_extract(element -> 'effort', '^-?\d+$') AS INTEGER) AS effort
    FROM (SELECT text_no, unnest(json_extract(doc, '$.stats[*]')) AS element FROM raw_documents)
)
SELECT id, name,
    max(value) FILTER (stat = 'vigor') AS vigor,
    max(value) FILTER (stat = 'might') AS might,
    max(value) FILTER (stat = 'guard') AS guard,
    max(value) FILTER (stat = 'focus') AS focus,
    max(value) FILTER (stat = 'ward') AS ward,
    max(value) FILTER (stat = 'pace') AS pace,
    vigor::BIGINT + might + guard + focus + ward + pace AS stat_total,
    sum(effort)::BIGINT AS effort_total
FROM raw_documents LEFT JOIN elements USING (text_no) GROUP BY text_no, id, name
