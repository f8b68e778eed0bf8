WITH monthly AS $monthly_rows
SELECT org_code, stat_year,
       coalesce(sum(population.whole1) FILTER (population.member1 = '総数'), 0) / 12 AS avg_population,
       coalesce(sum(waste.number1) FILTER (waste.member1 = '収集および搬入量'), 0)::DOUBLE AS waste_tonnes
FROM (FROM monthly WHERE series = 'population') AS population
LEFT JOIN (FROM monthly WHERE series = 'waste') AS waste USING (org_code, stat_year, stat_month)
GROUP BY ALL
