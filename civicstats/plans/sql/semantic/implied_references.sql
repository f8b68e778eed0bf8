-- A series refers to every other series all of whose headers it has too.
SELECT child.series, parent.series AS parent_series,
       list(child.slot ORDER BY parent.slot) AS slots, list(parent.slot ORDER BY parent.slot) AS parent_slots
FROM (SELECT *, count(*) OVER (PARTITION BY series) AS width FROM $key_dimensions) AS parent
JOIN (
    SELECT series, source_name AS header, first(slot ORDER BY entry_name) AS slot FROM semantic_model
    WHERE entry_kind = 'dimension' AND slot IN ('stat_year', 'stat_month', 'member1', 'member2') GROUP BY ALL
) AS child ON child.header = parent.header AND child.series <> parent.series
GROUP BY child.series, parent.series, width
HAVING count(*) = width
