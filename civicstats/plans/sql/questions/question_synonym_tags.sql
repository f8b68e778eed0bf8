SELECT question_id, entry_name, entry_kind, series, first(word ORDER BY length(word) DESC, word) AS synonym
FROM user_questions
JOIN (SELECT entry_name, entry_kind, series, unnest(synonyms) AS word FROM semantic_model)
  ON word <> '' AND contains(lower(question), lower(word))
GROUP BY ALL
