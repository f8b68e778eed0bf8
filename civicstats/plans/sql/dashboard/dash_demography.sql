SELECT org_code, stat_year,
       avg(whole1) FILTER (series = 'population' AND member1 = '総数') AS mean_total,
       avg(whole1) FILTER (series = 'population' AND member1 = '男') AS mean_male,
       avg(whole1) FILTER (series = 'population' AND member1 = '女') AS mean_female,
       (sum(whole1) FILTER (series = 'vitals' AND member1 = '出生' AND member2 = '総数'))::BIGINT AS births,
       (sum(whole1) FILTER (series = 'vitals' AND member1 = '死亡' AND member2 = '総数'))::BIGINT AS deaths,
       (sum(whole1) FILTER (series = 'migration' AND member1 = '転入' AND member2 = '総数'))::BIGINT AS moved_in,
       (sum(whole1) FILTER (series = 'migration' AND member1 = '転出' AND member2 = '総数'))::BIGINT AS moved_out
FROM $typed_rows
WHERE on_dashboard AND series IN ('population', 'vitals', 'migration')
GROUP BY ALL
