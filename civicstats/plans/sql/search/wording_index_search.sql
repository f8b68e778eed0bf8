-- The postings change how the chunks are found, and not which.
SELECT * FROM $chunk_search_lexical
