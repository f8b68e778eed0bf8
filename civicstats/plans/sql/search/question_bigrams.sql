-- How often each bigram occurs in each question, lower-cased and without white space.
SELECT question_id, org_code, bigram, count(*) AS n
FROM (
    SELECT question_id, org_code, unnest([wording[i:i + 1] FOR i IN range(1, length(wording))]) AS bigram
    FROM (
        SELECT DISTINCT question_id, org_code, regexp_replace(lower(question), '[\t-\r\x{85}\p{Z}]', '', 'g') AS wording
        FROM user_questions
    )
)
GROUP BY ALL
