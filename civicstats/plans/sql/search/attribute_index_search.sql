-- Skipping data files changes no result.
SELECT * FROM $chunk_search_filtered
