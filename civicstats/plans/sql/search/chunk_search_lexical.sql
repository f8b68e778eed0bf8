SELECT question_id, chunk_id, file_name, score,
       row_number() OVER (PARTITION BY question_id ORDER BY round(score, 9) DESC, chunk_id)::INTEGER AS hit_rank
FROM $wording_pairs
QUALIFY hit_rank <= 5
