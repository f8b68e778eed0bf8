WITH monthly AS $monthly_rows
SELECT org_code, stat_year, sum(museum.whole1)::BIGINT AS museum_visitors, sum(zoo.whole2)::BIGINT AS zoo_visitors
FROM (FROM monthly WHERE series = 'museum') AS museum
LEFT JOIN (FROM monthly WHERE series = 'zoo') AS zoo USING (org_code, stat_year, stat_month)
GROUP BY ALL
