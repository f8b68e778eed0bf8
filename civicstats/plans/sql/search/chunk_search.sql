SELECT question_id, chunk_id, file_name, chunk_text, score,
       row_number() OVER (PARTITION BY question_id ORDER BY round(score, 9) DESC, chunk_id)::INTEGER AS hit_rank
FROM $scored_pairs
QUALIFY hit_rank <= wanted
