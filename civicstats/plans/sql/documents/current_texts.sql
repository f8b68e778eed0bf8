-- Each file's latest upload, with its text if it is a text file in valid UTF-8.
SELECT *,
       CASE WHEN extension NOT IN ('md', 'txt') THEN 'UNSUPPORTED'
            WHEN full_text IS NULL THEN 'ERROR'
            ELSE 'OK' END AS status
FROM (
    SELECT *, count(*) OVER same_file AS uploads,
           lower(regexp_extract(file_path, '[.]([A-Za-z0-9]+)$', 1)) AS extension,
           regexp_replace(file_path, '[.][A-Za-z0-9]+$', '') AS file_name,
           if(extension IN ('md', 'txt'), regexp_replace(try(decode(content)), '^\x{FEFF}', ''), NULL) AS full_text
    FROM staged_documents
    WINDOW same_file AS (PARTITION BY org_code, file_path)
    QUALIFY upload_id = max(upload_id) OVER same_file
)
