WITH monthly AS $monthly_rows
SELECT org_code, stat_year, stat_month, population,
       coalesce(born, 0)::BIGINT AS births,
       coalesce(died, 0)::BIGINT AS deaths,
       population - lag(population) OVER (PARTITION BY org_code ORDER BY stat_year, stat_month) AS population_change
FROM (
    SELECT org_code, stat_year, stat_month, max(whole1) FILTER (member1 = '総数') AS population
    FROM monthly WHERE series = 'population' GROUP BY ALL
)
LEFT JOIN (
    SELECT org_code, stat_year, stat_month,
           sum(whole1) FILTER (member1 = '出生') AS born, sum(whole1) FILTER (member1 = '死亡') AS died
    FROM monthly WHERE series = 'vitals' AND member2 = '総数' GROUP BY ALL
) USING (org_code, stat_year, stat_month)
QUALIFY row_number() OVER (PARTITION BY org_code ORDER BY stat_year DESC, stat_month DESC) <= 24
