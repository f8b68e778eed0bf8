WITH monthly AS $monthly_rows
SELECT org_code, stat_year,
       coalesce(sum(cases), 0)::BIGINT AS fire_cases,
       coalesce(sum(damage), 0)::BIGINT AS fire_damage,
       coalesce(sum(crashes), 0)::BIGINT AS accidents,
       coalesce(sum(killed), 0)::BIGINT AS road_deaths
FROM (
    SELECT org_code, stat_year, stat_month,
           if(bool_or(member1 = '計'), sum(whole1) FILTER (member1 = '計'), sum(whole1)) AS cases,
           if(bool_or(member1 = '計'), sum(whole2) FILTER (member1 = '計'), sum(whole2)) AS damage
    FROM monthly WHERE series = 'fire' GROUP BY ALL
)
LEFT JOIN (
    SELECT org_code, stat_year, stat_month,
           sum(whole1) FILTER (member2 = '件数') AS crashes, sum(whole1) FILTER (member2 = '死者') AS killed
    FROM monthly WHERE series = 'accidents' GROUP BY ALL
) USING (org_code, stat_year, stat_month)
GROUP BY ALL
