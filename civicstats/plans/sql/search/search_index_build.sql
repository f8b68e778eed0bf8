SELECT org_code, chunk_id, file_name, chunk_index, chunk_text, [(x / size)::FLOAT FOR x IN embedding] AS unit_vector
FROM (SELECT *, sqrt(list_sum([x::DOUBLE * x FOR x IN embedding])) AS size FROM $searchable_chunks)
