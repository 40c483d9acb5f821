WITH listed AS (
    SELECT DISTINCT response_id AS page_response_id, name, requested_at AS listed_at FROM page_entries WHERE usable
), known AS (
    SELECT listed.*, response_id AS detail_response_id, requested_at AS fetched_at
    FROM listed LEFT JOIN detail_log ON good AND detail_log.name = listed.name AND requested_at <= listed_at
    QUALIFY row_number() OVER (PARTITION BY page_response_id, listed.name ORDER BY recency) = 1
)
SELECT known.*, id, weight FROM known LEFT JOIN decoded ON response_id = detail_response_id
