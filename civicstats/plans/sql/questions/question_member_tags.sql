WITH members AS (
    SELECT DISTINCT org_code, entry_name AS dimension, if(slot = 'member1', member1, member2) AS member
    FROM stat_rows JOIN semantic_model USING (series)
    WHERE entry_kind = 'dimension' AND slot IN ('member1', 'member2')
), occurrences AS (
    SELECT question_id, dimension, member, length(phrase) AS size,
           unnest([i FOR i IN range(length(wording)) IF wording[i + 1:i + length(phrase)] = phrase]) AS start
    FROM (SELECT DISTINCT question_id, org_code, lower(question) AS wording FROM user_questions)
    JOIN (SELECT *, lower(member) AS phrase FROM members) USING (org_code)
    WHERE regexp_matches(member, '[^\t-\r\x{85}\p{Z}]') AND contains(wording, phrase)
)
SELECT question_id, dimension, member, min(start)::INTEGER AS first_pos, bool_or(is_free) AS stands_alone
FROM (
    SELECT *, NOT EXISTS (
        FROM occurrences other
        WHERE other.question_id = own.question_id AND other.size > own.size
          AND other.start <= own.start AND own.start + own.size <= other.start + other.size
    ) AS is_free
    FROM occurrences own
)
GROUP BY ALL
