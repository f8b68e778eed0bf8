WITH monthly AS $monthly_rows
SELECT *
FROM (
    SELECT org_code, stat_year, stat_month, coalesce(sum(whole1) FILTER (member1 = '総数'), 0)::BIGINT AS tram_riders
    FROM monthly WHERE series = 'tram' GROUP BY ALL
)
LEFT JOIN (
    SELECT org_code, stat_year, stat_month, sum(whole1)::BIGINT AS airport_passengers
    FROM monthly WHERE series = 'airport' GROUP BY ALL
) USING (org_code, stat_year, stat_month)
QUALIFY row_number() OVER (PARTITION BY org_code ORDER BY stat_year DESC, stat_month DESC) <= 24
