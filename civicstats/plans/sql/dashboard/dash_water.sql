SELECT org_code, stat_year, member1 AS purpose, sum(whole2)::BIGINT AS volume_m3,
       (sum(sum(whole2)) OVER (PARTITION BY org_code, stat_year))::BIGINT AS year_total_m3
FROM $typed_rows
WHERE on_dashboard AND series = 'water'
GROUP BY org_code, stat_year, member1
