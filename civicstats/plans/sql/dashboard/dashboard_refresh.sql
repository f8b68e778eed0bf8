SELECT org_code, stat_year, series,
       CASE series WHEN 'population' THEN avg(whole1)
                   WHEN 'tram' THEN sum(whole1) / 12
                   WHEN 'waste' THEN sum(number1)::DOUBLE
                   WHEN 'water' THEN sum(whole2)
                   WHEN 'zoo' THEN sum(whole2)
                   ELSE sum(whole1) END AS amount
FROM $typed_rows
WHERE on_dashboard
  AND (series IN ('airport', 'zoo', 'art_museum', 'spending', 'water')
       OR (series = 'fire' AND member1 IS DISTINCT FROM '計')
       OR (series = 'museum' AND member1 IS DISTINCT FROM '総数')
       OR (series = 'accidents' AND member2 = '件数')
       OR (series = 'waste' AND member1 = '収集および搬入量')
       OR (series IN ('tram', 'population') AND member1 = '総数'))
GROUP BY org_code, stat_year, series
