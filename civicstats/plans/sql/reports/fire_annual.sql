SELECT org_code, stat_year, sum(whole1)::BIGINT AS fire_cases, sum(whole2)::BIGINT AS fire_damage
FROM $typed_rows
WHERE series = 'fire' AND member1 IS DISTINCT FROM '計' AND has_year
GROUP BY ALL
