WITH earlier AS (
    WITH staged_documents AS (FROM main.staged_documents WHERE uploaded_at < TIMESTAMP '2024-09-01')
    FROM $document_chunks_fixed
)
SELECT org_code, file_path, chunk_index,
       CASE WHEN earlier.chunk_text IS NULL THEN 'added'
            WHEN later.chunk_text IS NULL THEN 'removed'
            WHEN earlier.chunk_text <> later.chunk_text THEN 'changed'
            ELSE 'kept' END AS action,
       later.chunk_text
FROM earlier FULL JOIN $document_chunks_fixed AS later USING (org_code, file_path, chunk_index)
