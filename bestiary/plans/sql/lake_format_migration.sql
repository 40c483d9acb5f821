WITH listing AS (
    SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM catalog_listing
), documents AS (
    SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM raw_details
), typed AS (
    SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM typed_creatures
)
SELECT table_name, name AS column_name, value[1] AS n_rows, value[1] - value[2] AS n_null, value[3] AS n_distinct
FROM (
    SELECT 'catalog_listing' AS table_name, * FROM (UNPIVOT listing ON COLUMNS(*))
    UNION ALL SELECT 'raw_details', * FROM (UNPIVOT documents ON COLUMNS(*))
    UNION ALL SELECT 'typed_creatures', * FROM (UNPIVOT typed ON COLUMNS(*))
)
