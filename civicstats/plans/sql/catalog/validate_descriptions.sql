SELECT reply_id, entry_pos, table_id, proposed_name, description,
       CASE WHEN table_name IS NULL THEN 'unknown_table'
            WHEN own_name IS NULL THEN 'unknown_column'
            ELSE 'accepted' END AS verdict,
       if(verdict = 'accepted', own_name, NULL) AS column_name
FROM $column_entries
LEFT JOIN catalog_tables USING (table_id)
LEFT JOIN (
    SELECT table_id, column_key, arg_max(column_name, ordinal_position) AS own_name FROM $keyed_columns GROUP BY ALL
) USING (table_id, column_key)
