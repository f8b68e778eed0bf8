WITH monthly AS $monthly_rows
SELECT org_code, stat_year,
       coalesce(sum(fire.whole1) FILTER (fire.member1 = '計'), 0)::BIGINT AS fire_cases,
       coalesce(sum(fire.whole2) FILTER (fire.member1 = '計'), 0)::BIGINT AS fire_damage,
       coalesce(sum(road.whole1) FILTER (road.member2 = '件数'), 0)::BIGINT AS accidents,
       coalesce(sum(road.whole1) FILTER (road.member2 = '死者'), 0)::BIGINT AS road_deaths
FROM (FROM monthly WHERE series = 'fire') AS fire
LEFT JOIN (FROM monthly WHERE series = 'accidents') AS road USING (org_code, stat_year, stat_month)
GROUP BY ALL
