SELECT org_code, stat_year, sum(whole1)::BIGINT AS riders, sum(whole2)::BIGINT AS revenue
FROM $typed_rows
WHERE series = 'tram' AND member1 = '総数' AND has_year
GROUP BY ALL
