SELECT org_code, chunk_id, change_id, file_name, chunk_index, chunk_text, changed_at FROM $current_chunks
