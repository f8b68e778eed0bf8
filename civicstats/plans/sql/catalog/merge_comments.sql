SELECT table_id, ordinal_position, column_name, column_comment AS old_comment,
       coalesce(if(is_blank, proposal, NULL), column_comment) AS filled_comment,
       coalesce(proposal, column_comment) AS overwritten_comment
FROM $keyed_columns
JOIN $documentable_objects USING (table_id)
LEFT JOIN $column_proposals USING (table_id, column_key)
