-- The replies that are JSON objects, and whether each is the latest of all replies for its object.
SELECT reply_id, table_id, is_latest, parsed, parsed ->> '$.TABLE[0].description' AS table_description
FROM (
    SELECT *, if(json_valid(reply), reply, NULL)::JSON AS parsed,
           reply_id = max(reply_id) OVER (PARTITION BY table_id) AS is_latest
    FROM description_replies
)
WHERE json_type(parsed) = 'OBJECT'
