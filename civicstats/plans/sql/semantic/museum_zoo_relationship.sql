WITH monthly AS $monthly_rows
SELECT org_code, stat_year, stat_month, member1 AS exhibit_class, member2 AS age_group, whole1 AS museum_visitors,
       zoo_open_days, zoo_visitors
FROM monthly
JOIN (
    SELECT org_code, stat_year, stat_month, max(whole1) AS zoo_open_days, max(whole2) AS zoo_visitors
    FROM monthly WHERE series = 'zoo' GROUP BY ALL
) USING (org_code, stat_year, stat_month)
WHERE series = 'museum'
