SELECT question_id, chunk_id, file_name, chunk_index, score,
       row_number() OVER (PARTITION BY question_id ORDER BY round(score, 9) DESC, chunk_id)::INTEGER AS hit_rank
FROM $scored_pairs
WHERE (file_filter IS NOT NULL OR max_chunk_index IS NOT NULL)
  AND coalesce(file_name = file_filter, true) AND coalesce(chunk_index <= max_chunk_index, true)
QUALIFY hit_rank <= wanted
