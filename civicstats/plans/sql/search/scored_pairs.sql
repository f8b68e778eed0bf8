-- Every question with a usable embedding against every searchable chunk of its organisation.
WITH questions AS MATERIALIZED $searchable_questions, chunks AS MATERIALIZED $searchable_chunks
SELECT question_id, coalesce(max_results, 5) AS wanted, file_filter, max_chunk_index,
       chunk_id, file_name, chunk_index, chunk_text,
       list_cosine_similarity(questions.embedding::DOUBLE[], chunks.embedding::DOUBLE[]) AS score
FROM questions JOIN chunks USING (org_code)
