SELECT org_code, stat_year, series AS facility, sum(if(series = 'zoo', whole2, whole1))::BIGINT AS visitors
FROM $typed_rows
WHERE on_dashboard AND (series = 'zoo' OR (series = 'museum' AND member1 IS DISTINCT FROM '総数'))
GROUP BY org_code, stat_year, series
QUALIFY count(*) OVER (PARTITION BY org_code, stat_year) = 2
