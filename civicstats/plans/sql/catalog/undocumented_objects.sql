SELECT table_id, org_code, table_schema, table_name, table_blank,
       count(ordinal_position) AS column_count, count(*) FILTER (is_blank) AS blank_columns
FROM $documentable_objects LEFT JOIN $keyed_columns USING (table_id)
GROUP BY ALL
HAVING table_blank OR blank_columns > 0
