SELECT org.org_code, field.entry_name,
       CASE WHEN count(found.table_id) = 0 THEN 'no_table'
            WHEN count(col.column_name) = 0 THEN 'no_column'
            ELSE 'ok' END AS status
FROM (SELECT DISTINCT org_code FROM catalog_tables) AS org
JOIN semantic_model AS field ON field.entry_kind IN ('dimension', 'fact', 'metric')
LEFT JOIN (FROM semantic_model WHERE entry_kind = 'table') AS home ON home.series = field.series
LEFT JOIN (FROM catalog_tables WHERE table_schema = 'PUBLIC') AS found
       ON found.org_code = org.org_code AND found.table_name = home.source_name
LEFT JOIN catalog_columns AS col ON col.table_id = found.table_id AND col.column_name = field.source_name
GROUP BY ALL
