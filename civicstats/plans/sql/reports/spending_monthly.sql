SELECT org_code, stat_year, stat_month, member1 AS category, sum(whole1)::BIGINT AS yen
FROM $monthly_rows
WHERE series = 'spending'
GROUP BY ALL
