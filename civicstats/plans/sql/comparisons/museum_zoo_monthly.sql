WITH monthly AS $monthly_rows
SELECT *
FROM (
    SELECT org_code, stat_year, stat_month,
           (sum(whole1) FILTER (member1 IS DISTINCT FROM '総数'))::BIGINT AS museum_visitors
    FROM monthly WHERE series = 'museum' GROUP BY ALL
)
LEFT JOIN (
    SELECT org_code, stat_year, stat_month, max(whole2) AS zoo_visitors
    FROM monthly WHERE series = 'zoo' GROUP BY ALL
) USING (org_code, stat_year, stat_month)
QUALIFY row_number() OVER (PARTITION BY org_code ORDER BY stat_year DESC, stat_month DESC) <= 24
