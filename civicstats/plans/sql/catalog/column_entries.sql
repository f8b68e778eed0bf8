-- Every element of every readable reply's COLUMNS list.
SELECT * EXCLUDE (entry), entry ->> 'name' AS proposed_name, upper(proposed_name) AS column_key,
       entry ->> 'description' AS description
FROM (
    SELECT reply_id, table_id, is_latest,
           (generate_subscripts(json_extract(parsed, '$.COLUMNS[*]'), 1) - 1)::INTEGER AS entry_pos,
           unnest(json_extract(parsed, '$.COLUMNS[*]')) AS entry
    FROM $readable_replies
)
