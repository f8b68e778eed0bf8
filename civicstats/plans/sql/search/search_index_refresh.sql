SELECT org_code, chunk_id,
       CASE WHEN earlier.chunk_text IS NULL THEN 'added'
            WHEN later.chunk_text IS NULL THEN 'removed'
            WHEN earlier.chunk_text <> later.chunk_text THEN 'changed'
            ELSE 'kept' END AS action,
       coalesce(later.file_name, earlier.file_name) AS file_name,
       coalesce(later.chunk_index, earlier.chunk_index) AS chunk_index,
       coalesce(later.chunk_text, earlier.chunk_text) AS chunk_text
FROM (
    FROM chunk_changes WHERE changed_at < TIMESTAMP '2024-09-01'
    QUALIFY row_number() OVER (PARTITION BY org_code, chunk_id ORDER BY change_id DESC) = 1 AND chunk_text IS NOT NULL
) AS earlier
FULL JOIN $current_chunks AS later USING (org_code, chunk_id)
