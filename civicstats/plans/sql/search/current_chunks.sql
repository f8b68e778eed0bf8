-- Each chunk's latest change, unless that removed it.
SELECT *
FROM (FROM chunk_changes QUALIFY row_number() OVER (PARTITION BY org_code, chunk_id ORDER BY change_id DESC) = 1)
WHERE chunk_text IS NOT NULL
