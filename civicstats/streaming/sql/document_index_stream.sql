SELECT org_code, file_path, upload_id, status,
       count(chunk_id) AS chunk_count, coalesce(sum(length(chunk_text)), 0)::BIGINT AS indexed_chars
FROM $current_texts LEFT JOIN $document_chunks_fixed USING (org_code, file_path)
GROUP BY ALL
