SELECT org_code, stat_year,
       (sum(whole1) FILTER (series = 'museum' AND member1 IS DISTINCT FROM '総数'))::BIGINT AS museum_visitors,
       (sum(whole2) FILTER (series = 'zoo'))::BIGINT AS zoo_visitors,
       (sum(whole1) FILTER (series = 'art_museum'))::BIGINT AS art_museum_visitors
FROM $typed_rows
WHERE on_dashboard AND series IN ('museum', 'zoo', 'art_museum')
GROUP BY ALL
