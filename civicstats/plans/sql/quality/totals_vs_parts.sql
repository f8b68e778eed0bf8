SELECT org_code, series, stat_year, stat_month, other_member,
       (sum(whole1) FILTER (is_total))::BIGINT AS total_value,
       (sum(whole1) FILTER (NOT is_total))::BIGINT AS parts_value,
       total_value - parts_value AS difference
FROM (
    SELECT *,
           if(series IN ('vitals', 'migration'), member1, member2) AS other_member,
           if(series IN ('vitals', 'migration'), member2, member1)
               IS NOT DISTINCT FROM if(series = 'fire', '計', '総数') AS is_total
    FROM $monthly_rows
    WHERE series IN ('population', 'tram', 'museum', 'fire', 'vitals', 'migration')
)
GROUP BY org_code, series, stat_year, stat_month, other_member
HAVING total_value <> parts_value
