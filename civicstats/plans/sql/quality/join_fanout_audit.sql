WITH monthly AS $monthly_rows,
     fire AS (FROM monthly WHERE series = 'fire'),
     road AS (FROM monthly WHERE series = 'accidents')
SELECT org_code, stat_year, joined_rows,
       coalesce(fires_in_pairs, 0)::BIGINT AS fires_joined, coalesce(accidents_in_pairs, 0)::BIGINT AS accidents_joined,
       coalesce(fires, 0)::BIGINT AS fires_once, coalesce(accidents, 0)::BIGINT AS accidents_once
FROM (
    SELECT org_code, stat_year, count(*) AS joined_rows,
           sum(fire.whole1) FILTER (fire.member1 = '計') AS fires_in_pairs,
           sum(road.whole1) FILTER (road.member2 = '件数') AS accidents_in_pairs
    FROM fire LEFT JOIN road USING (org_code, stat_year, stat_month) GROUP BY ALL
)
LEFT JOIN (
    SELECT org_code, stat_year, sum(whole1) AS fires FROM fire WHERE member1 = '計' GROUP BY ALL
) USING (org_code, stat_year)
LEFT JOIN (
    SELECT org_code, stat_year, sum(whole1) AS accidents
    FROM road SEMI JOIN fire USING (org_code, stat_year, stat_month) WHERE member2 = '件数' GROUP BY ALL
) USING (org_code, stat_year)
