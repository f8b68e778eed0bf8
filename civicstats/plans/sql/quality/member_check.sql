WITH used AS (
    SELECT org_code, entry_name AS dimension, members, by_slot[slot] AS member, count(*) AS row_count
    FROM $slotted_rows JOIN semantic_model USING (series)
    WHERE entry_kind = 'dimension' AND slot IN ('member1', 'member2') AND members IS NOT NULL
    GROUP BY ALL
)
SELECT org_code, dimension, member, 'undeclared' AS problem, row_count
FROM used WHERE NOT list_contains(members, member)
UNION ALL
SELECT org_code, dimension, member, 'missing', 0
FROM (SELECT DISTINCT org_code, dimension, unnest(members) AS member FROM used) AS declared
ANTI JOIN used USING (org_code, dimension, member)
WHERE member IS NOT NULL
