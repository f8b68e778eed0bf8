-- The base tables and views outside the system schema, and whether their comment is blank.
SELECT *, NOT regexp_matches(coalesce(table_comment, ''), '[^\t-\r\x{85}\p{Z}]') AS table_blank
FROM catalog_tables
WHERE table_type IN ('BASE TABLE', 'VIEW') AND table_schema <> 'INFORMATION_SCHEMA'
