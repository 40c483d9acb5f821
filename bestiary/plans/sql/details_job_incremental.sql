WITH actions AS (
    SELECT listed.name, answer.response_id,
        CASE
            WHEN listed.name IN (SELECT name FROM raw_documents) THEN 'present'
            WHEN good THEN 'appended'
            ELSE 'failed'
        END AS action
    FROM listed_names listed LEFT JOIN detail_log answer ON answer.name = listed.name AND recency = 1
)
SELECT actions.name, action, decoded.response_id, decoded.id
FROM actions LEFT JOIN decoded ON decoded.response_id = if(action = 'appended', actions.response_id, NULL)
