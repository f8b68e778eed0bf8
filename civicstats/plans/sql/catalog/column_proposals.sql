-- What each object's latest reply last says about each column name, and in how many entries.
SELECT table_id, column_key, arg_max(description, entry_pos) AS proposal, count(*) AS entries
FROM $column_entries
WHERE is_latest AND proposed_name IS NOT NULL AND description IS NOT NULL
GROUP BY ALL
