WITH asked AS (
    SELECT question_id, list(bigram) AS bigrams FROM $question_bigrams GROUP BY ALL
), known AS (
    SELECT entry_name, regexp_replace(lower(description), '[\t-\r\x{85}\p{Z}]', '', 'g') AS wording,
           list_distinct([wording[i:i + 1] FOR i IN range(1, length(wording))]) AS bigrams
    FROM semantic_model WHERE entry_kind = 'verified_query'
), best AS (
    SELECT question_id, entry_name,
           len(list_intersect(asked.bigrams, known.bigrams)) / list_unique(asked.bigrams || known.bigrams) AS jaccard
    FROM asked JOIN known ON list_has_any(asked.bigrams, known.bigrams)
    QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY jaccard DESC, entry_name) = 1
)
SELECT question_id, entry_name AS verified_query, coalesce(jaccard, 0) AS similarity
FROM (SELECT DISTINCT question_id FROM user_questions) LEFT JOIN best USING (question_id)
