WITH monthly AS $monthly_rows
SELECT *,
       population - lag(population) OVER (PARTITION BY org_code ORDER BY stat_year, stat_month) AS population_change
FROM (
    SELECT org_code, stat_year, stat_month,
           max(people.whole1) FILTER (people.member1 = '総数') AS population,
           coalesce(sum(vitals.whole1) FILTER (vitals.member1 = '出生' AND vitals.member2 = '総数'), 0)::BIGINT AS births,
           coalesce(sum(vitals.whole1) FILTER (vitals.member1 = '死亡' AND vitals.member2 = '総数'), 0)::BIGINT AS deaths
    FROM (FROM monthly WHERE series = 'population') AS people
    LEFT JOIN (FROM monthly WHERE series = 'vitals') AS vitals USING (org_code, stat_year, stat_month)
    GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY org_code ORDER BY stat_year DESC, stat_month DESC) <= 24
