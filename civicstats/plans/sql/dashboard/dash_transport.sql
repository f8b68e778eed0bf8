SELECT org_code, stat_year,
       sum(whole1) FILTER (series = 'tram' AND member1 = '総数') / 12 AS avg_monthly_riders,
       sum(whole2) FILTER (series = 'tram' AND member1 = '総数') / 12 AS avg_monthly_revenue,
       (sum(whole1) FILTER (series = 'tram' AND member1 = '定期'))::BIGINT AS pass_riders,
       (sum(whole1) FILTER (series = 'tram' AND member1 = '定期外'))::BIGINT AS non_pass_riders,
       (sum(whole1) FILTER (series = 'airport'))::BIGINT AS airport_passengers
FROM $typed_rows
WHERE on_dashboard AND series IN ('tram', 'airport')
GROUP BY ALL
