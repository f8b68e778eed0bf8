SELECT org_code, file_path, (start // 450)::INTEGER AS chunk_index, file_name,
       printf('%s_%04d', file_name, chunk_index) AS chunk_id, substr(full_text, start + 1, 500) AS chunk_text
FROM (SELECT *, unnest(range(0, greatest(length(full_text) - 50, 1), 450)) AS start FROM $current_texts)
WHERE length(trim(chunk_text, ' ')) > 30
