-- The label columns that identify each series' rows, with the header of each.
SELECT series, slot, first(source_name ORDER BY entry_name) AS header
FROM semantic_model
WHERE entry_kind = 'dimension' AND series IS NOT NULL AND slot IN ('stat_year', 'stat_month', 'member1', 'member2')
GROUP BY ALL
