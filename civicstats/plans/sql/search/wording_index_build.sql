SELECT *, count(*) OVER term AS chunk_count, max(weight) OVER term AS max_weight
FROM (
    SELECT org_code, bigram, chunk_id, count(*) AS occurrences,
           count(*) / sqrt(sum(count(*) * count(*)) OVER (PARTITION BY org_code, chunk_id)) AS weight
    FROM (
        SELECT org_code, chunk_id, unnest([wording[i:i + 1] FOR i IN range(1, length(wording))]) AS bigram
        FROM (SELECT *, regexp_replace(lower(chunk_text), '[\t-\r\x{85}\p{Z}]', '', 'g') AS wording
              FROM $current_chunks)
    )
    GROUP BY org_code, bigram, chunk_id
)
WINDOW term AS (PARTITION BY org_code, bigram)
