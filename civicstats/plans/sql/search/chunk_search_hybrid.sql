WITH settings AS (
    SELECT DISTINCT question_id, org_code, coalesce(max_results, 5) AS wanted, file_filter, max_chunk_index
    FROM user_questions
), ranked AS (
    SELECT question_id, org_code, wanted, chunk_id, kind,
           row_number() OVER (PARTITION BY question_id, kind ORDER BY round(score, 9) DESC, chunk_id)::INTEGER AS place
    FROM (
        SELECT question_id, chunk_id, file_name, chunk_index, score, 'meaning' AS kind FROM $scored_pairs
        UNION ALL
        SELECT question_id, chunk_id, file_name, chunk_index, score, 'wording' FROM $wording_pairs
    ) JOIN settings USING (question_id)
    WHERE coalesce(file_name = file_filter, true) AND coalesce(chunk_index <= max_chunk_index, true)
    QUALIFY place <= greatest(wanted, 20)
), fused AS (
    SELECT question_id, org_code, wanted, chunk_id, sum(1::DOUBLE / (60 + place)) AS score,
           min(place) FILTER (kind = 'meaning') AS meaning_rank, min(place) FILTER (kind = 'wording') AS wording_rank
    FROM ranked GROUP BY ALL
)
SELECT question_id, chunk_id, file_name, chunk_index, chunk_text, meaning_rank, wording_rank, score,
       row_number() OVER (PARTITION BY question_id ORDER BY round(score, 12) DESC, chunk_id)::INTEGER AS hit_rank
FROM fused JOIN $current_chunks USING (org_code, chunk_id)
QUALIFY hit_rank <= wanted
