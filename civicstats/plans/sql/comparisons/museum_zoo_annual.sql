WITH monthly AS $monthly_rows
SELECT org_code, stat_year, sum(museum)::BIGINT AS museum_visitors, sum(zoo)::BIGINT AS zoo_visitors
FROM (
    SELECT org_code, stat_year, stat_month, sum(whole1) FILTER (member1 IS DISTINCT FROM '総数') AS museum
    FROM monthly WHERE series = 'museum' GROUP BY ALL
)
LEFT JOIN (
    SELECT org_code, stat_year, stat_month, sum(whole2) AS zoo
    FROM monthly WHERE series = 'zoo' GROUP BY ALL
) USING (org_code, stat_year, stat_month)
GROUP BY ALL
