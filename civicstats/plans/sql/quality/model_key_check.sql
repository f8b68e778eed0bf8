WITH keys AS (
    SELECT series, org_code, stat_year, stat_month,
           if(series = 'museum', member1, NULL) AS member1, if(series = 'museum', member2, NULL) AS member2,
           count(*) AS row_count
    FROM stat_rows WHERE series IN ('museum', 'zoo') GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT 'duplicate' AS problem, * FROM keys WHERE row_count > 1
UNION ALL
SELECT 'orphan', museum.*
FROM (FROM keys WHERE series = 'museum') AS museum
ANTI JOIN (FROM keys WHERE series = 'zoo') AS zoo USING (org_code, stat_year, stat_month)
