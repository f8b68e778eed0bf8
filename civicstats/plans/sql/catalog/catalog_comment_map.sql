SELECT table_id, concat_ws('.', org_code, table_schema, table_name) AS full_name,
       coalesce(table_comment, '') AS table_comment,
       coalesce(names, []) AS column_names, coalesce(by_key, []) AS comments
FROM $documentable_objects
LEFT JOIN (
    SELECT table_id, list(column_name ORDER BY ordinal_position) AS names FROM catalog_columns GROUP BY ALL
) USING (table_id)
LEFT JOIN (
    SELECT table_id,
           list({'column_key': column_key, 'column_comment': coalesce(column_comment, '')}
                ORDER BY column_key) AS by_key
    FROM (FROM $keyed_columns QUALIFY ordinal_position = max(ordinal_position) OVER (PARTITION BY table_id, column_key))
    GROUP BY ALL
) USING (table_id)
