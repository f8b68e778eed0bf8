-- The months for which an organisation has both its population and its tram riders.
SELECT org_code, stat_month,
       max(whole1) FILTER (series = 'population') AS population, sum(whole1) FILTER (series = 'tram') AS riders
FROM $typed_rows
WHERE has_month AND member1 = '総数'
GROUP BY ALL
HAVING population IS NOT NULL AND riders IS NOT NULL
