SELECT *,
       sign(pass_riders) * sign(total_riders)
           * ((2000 * abs(pass_riders)::HUGEINT + abs(total_riders)) // nullif(2 * abs(total_riders), 0))
           / 10 AS pass_pct
FROM (
    SELECT org_code, stat_year,
           coalesce(sum(whole1) FILTER (member1 = '定期'), 0)::BIGINT AS pass_riders,
           coalesce(sum(whole1) FILTER (member1 = '定期外'), 0)::BIGINT AS non_pass_riders,
           coalesce(sum(whole1) FILTER (member1 = '総数'), 0)::BIGINT AS total_riders
    FROM $typed_rows
    WHERE series = 'tram' AND has_year
    GROUP BY ALL
)
