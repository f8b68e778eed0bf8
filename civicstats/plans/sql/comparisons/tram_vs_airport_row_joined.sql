WITH monthly AS $monthly_rows
SELECT org_code, stat_year, stat_month,
       coalesce(sum(tram.whole1) FILTER (tram.member1 = '総数'), 0)::BIGINT AS tram_riders,
       sum(airport.whole1)::BIGINT AS airport_passengers
FROM (FROM monthly WHERE series = 'tram') AS tram
LEFT JOIN (FROM monthly WHERE series = 'airport') AS airport USING (org_code, stat_year, stat_month)
GROUP BY org_code, stat_year, stat_month
QUALIFY row_number() OVER (PARTITION BY org_code ORDER BY stat_year DESC, stat_month DESC) <= 24
