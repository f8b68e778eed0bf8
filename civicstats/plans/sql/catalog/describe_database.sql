WITH columns AS $keyed_columns, proposals AS $column_proposals
SELECT table_id,
       CASE WHEN has_gap IS NULL THEN 'skipped'
            WHEN parsed IS NULL THEN 'error'
            ELSE 'ok' END AS status,
       (table_blank AND table_description IS NOT NULL)::INTEGER AS tbl_updated,
       coalesce(filled, 0) AS cols_updated,
       if(status = 'ok', coalesce(invented, 0), 0)::BIGINT AS warnings,
       CASE WHEN tbl_updated = 0 THEN object.table_comment
            WHEN target_text <> '' AND regexp_matches(source_text, '[^\t-\r\x{85}\p{Z}]') THEN target_text
            ELSE table_description END AS table_comment
FROM $documentable_objects AS object
LEFT JOIN (SELECT table_id, true AS has_gap FROM $undocumented_objects) USING (table_id)
LEFT JOIN (FROM $readable_replies WHERE is_latest) USING (table_id)
LEFT JOIN (
    SELECT table_id, count(*) AS filled
    FROM columns JOIN proposals USING (table_id, column_key) WHERE is_blank GROUP BY ALL
) USING (table_id)
LEFT JOIN (
    SELECT table_id, sum(entries) AS invented FROM proposals ANTI JOIN columns USING (table_id, column_key) GROUP BY ALL
) USING (table_id)
LEFT JOIN translation_memory ON source_text = table_description
