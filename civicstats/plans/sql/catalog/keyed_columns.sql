-- The columns with their upper-cased name, and whether their comment is blank.
SELECT *, upper(column_name) AS column_key,
       NOT regexp_matches(coalesce(column_comment, ''), '[^\t-\r\x{85}\p{Z}]') AS is_blank
FROM catalog_columns
