SELECT source_text, uses,
       CASE WHEN NOT regexp_matches(source_text, '[^\t-\r\x{85}\p{Z}]') THEN 'blank'
            WHEN target_text <> '' THEN 'translated'
            ELSE 'fallback' END AS outcome,
       if(outcome = 'translated', target_text, source_text) AS result_text
FROM (
    SELECT entry ->> 'description' AS source_text, count(*) AS uses
    FROM (
        SELECT unnest(json_extract(parsed, '$.TABLE[*]') || json_extract(parsed, '$.COLUMNS[*]')) AS entry
        FROM $readable_replies
    )
    GROUP BY ALL
)
LEFT JOIN translation_memory USING (source_text)
WHERE source_text IS NOT NULL
