WITH columns AS $keyed_columns,
     proposals AS $column_proposals,
     known AS (
         SELECT source_text FROM translation_memory
         WHERE target_text <> '' AND regexp_matches(source_text, '[^\t-\r\x{85}\p{Z}]')
     )
SELECT org_code, count(*) AS total_objects,
       count(*) FILTER (parsed IS NULL) AS object_errors,
       count(table_description) AS tables_updated,
       coalesce(sum(updated), 0)::BIGINT AS columns_updated,
       coalesce(sum(invented), 0)::BIGINT AS column_warnings,
       (count(*) FILTER (table_description IN (FROM known)) + coalesce(sum(in_japanese), 0))::BIGINT AS translated
FROM $documentable_objects
LEFT JOIN (FROM $readable_replies WHERE is_latest) USING (table_id)
LEFT JOIN (
    SELECT table_id, count(*) AS updated, count(*) FILTER (proposal IN (FROM known)) AS in_japanese
    FROM columns JOIN proposals USING (table_id, column_key) GROUP BY ALL
) USING (table_id)
LEFT JOIN (
    SELECT table_id, sum(entries) AS invented FROM proposals ANTI JOIN columns USING (table_id, column_key) GROUP BY ALL
) USING (table_id)
GROUP BY org_code
