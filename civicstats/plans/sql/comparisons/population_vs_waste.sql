WITH monthly AS $monthly_rows
SELECT org_code, stat_year,
       coalesce(sum(people), 0) / 12 AS avg_population, coalesce(sum(tonnes), 0)::DOUBLE AS waste_tonnes
FROM (
    SELECT org_code, stat_year, stat_month, sum(whole1) FILTER (member1 = '総数') AS people
    FROM monthly WHERE series = 'population' GROUP BY ALL
)
LEFT JOIN (
    SELECT org_code, stat_month, sum(number1) AS tonnes
    FROM monthly WHERE series = 'waste' AND member1 = '収集および搬入量' GROUP BY ALL
) USING (org_code, stat_month)
GROUP BY ALL
