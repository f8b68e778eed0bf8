SELECT org_code, stat_year, member1 AS category, sum(whole1)::BIGINT AS yen,
       row_number() OVER (
           PARTITION BY org_code, stat_year ORDER BY sum(whole1) DESC NULLS LAST, member1 NULLS LAST
       )::INTEGER AS spend_rank
FROM $typed_rows
WHERE series = 'spending' AND has_year
GROUP BY org_code, stat_year, member1
