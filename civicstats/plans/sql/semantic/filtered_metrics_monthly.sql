SELECT org_code, stat_month,
       (sum(whole1) FILTER (series = 'population' AND member1 = '総数'))::BIGINT AS total_population,
       (sum(whole1) FILTER (series = 'tram' AND member1 = '総数'))::BIGINT AS tram_riders,
       (sum(whole2) FILTER (series = 'tram' AND member1 = '総数'))::BIGINT AS tram_revenue,
       (sum(whole1) FILTER (series = 'museum' AND member1 IS DISTINCT FROM '総数'))::BIGINT AS museum_visitors,
       avg(number1::DOUBLE) FILTER (series = 'jobs' AND member1 = '有効求人倍率') AS job_vacancy_rate
FROM $typed_rows
WHERE has_month AND series IN ('population', 'tram', 'museum', 'jobs')
GROUP BY ALL
