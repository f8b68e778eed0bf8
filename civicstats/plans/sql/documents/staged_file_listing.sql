SELECT org_code, file_path, extension, octet_length(content) AS size_bytes, md5(content) AS content_md5,
       upload_id, uploads
FROM $current_texts
WHERE extension IN ('pdf', 'md', 'txt')
