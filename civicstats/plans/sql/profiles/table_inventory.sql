SELECT table_id, org_code, table_name, table_comment, row_count
FROM catalog_tables
LEFT JOIN (
    SELECT org_code, table_name, count(*) AS row_count
    FROM stat_rows
    JOIN (SELECT DISTINCT series, source_name AS table_name FROM semantic_model WHERE entry_kind = 'table')
         USING (series)
    GROUP BY ALL
) USING (org_code, table_name)
WHERE table_schema = 'PUBLIC' AND table_type = 'BASE TABLE' AND table_name <> 'DATASET_CATALOG'
