SELECT org_code, stat_year,
       (sum(number3) FILTER (series = 'tram_ops'))::DOUBLE AS tram_distance,
       (sum(whole1) FILTER (series = 'zoo'))::BIGINT AS zoo_open_days,
       (sum(whole2) FILTER (series = 'zoo'))::BIGINT AS zoo_visitors,
       (sum(whole1) FILTER (series = 'fire' AND member1 IS DISTINCT FROM '計'))::BIGINT AS fire_cases,
       (sum(whole2) FILTER (series = 'fire' AND member1 IS DISTINCT FROM '計'))::BIGINT AS fire_damage,
       (sum(whole2) FILTER (series = 'water'))::BIGINT AS water_volume
FROM $typed_rows
WHERE has_year AND series IN ('tram_ops', 'zoo', 'fire', 'water')
GROUP BY ALL
