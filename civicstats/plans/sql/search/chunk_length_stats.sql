SELECT org_code, count(*) AS chunk_count, count(DISTINCT file_name) AS file_count,
       round(avg(length(chunk_text)))::INTEGER AS avg_chars,
       min(length(chunk_text))::INTEGER AS min_chars,
       max(length(chunk_text))::INTEGER AS max_chars,
       first(chunk_text[1:150] ORDER BY chunk_index, chunk_id) AS first_preview
FROM $current_chunks
GROUP BY ALL
