WITH fires AS (FROM $typed_rows WHERE on_dashboard AND series = 'fire' AND member1 IS DISTINCT FROM '計')
SELECT org_code, stat_year, member1 AS kind, sum(whole1)::BIGINT AS fire_cases, sum(whole2)::BIGINT AS fire_damage
FROM fires WHERE member1 IN ('建物', '車両', '林野', 'その他') GROUP BY ALL
UNION ALL
SELECT org_code, stat_year, 'all', sum(whole1)::BIGINT, sum(whole2)::BIGINT
FROM fires GROUP BY ALL
