-- Every question against every current chunk of its organisation that shares a bigram with it.
WITH asked AS (
    SELECT *, sqrt(sum(n * n) OVER (PARTITION BY question_id)) AS size FROM $question_bigrams
), offered AS (
    SELECT org_code, chunk_id, file_name, chunk_index, bigram, count(*) AS n,
           sqrt(sum(count(*) * count(*)) OVER (PARTITION BY org_code, chunk_id)) AS size
    FROM (
        SELECT org_code, chunk_id, file_name, chunk_index,
               unnest([wording[i:i + 1] FOR i IN range(1, length(wording))]) AS bigram
        FROM (SELECT *, regexp_replace(lower(chunk_text), '[\t-\r\x{85}\p{Z}]', '', 'g') AS wording
              FROM $current_chunks)
    )
    GROUP BY org_code, chunk_id, file_name, chunk_index, bigram
)
SELECT question_id, chunk_id, file_name, chunk_index,
       sum(asked.n * offered.n) / any_value(asked.size * offered.size) AS score
FROM asked JOIN offered USING (org_code, bigram) GROUP BY ALL
