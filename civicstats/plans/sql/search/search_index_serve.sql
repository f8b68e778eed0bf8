WITH versions AS (
    SELECT * FROM chunk_changes, (VALUES (1), (2)) AS numbers(index_version)
    WHERE index_version = 2 OR changed_at < '2024-09-01'
    QUALIFY row_number() OVER (PARTITION BY index_version, org_code, chunk_id ORDER BY change_id DESC) = 1
), scored AS (
    SELECT question_id, index_version, chunk_id, file_name, chunk_index, chunk_text, max_results,
           list_cosine_similarity(question.embedding::DOUBLE[], chunk.embedding::DOUBLE[]) AS score
    FROM $searchable_questions AS question
    JOIN versions AS chunk USING (org_code)
    WHERE index_version = if(asked_at < '2024-09-01', 1, 2) AND chunk_text IS NOT NULL
      AND len(chunk.embedding) = 64 AND len([x FOR x IN chunk.embedding IF isfinite(x)]) = 64
      AND list_max([abs(x) FOR x IN chunk.embedding]) > 0
      AND coalesce(file_name = file_filter, true) AND coalesce(chunk_index <= max_chunk_index, true)
)
SELECT * EXCLUDE (max_results),
       row_number() OVER (PARTITION BY question_id ORDER BY round(score, 9) DESC, chunk_id)::INTEGER AS hit_rank
FROM scored
QUALIFY hit_rank <= coalesce(max_results, 5)
