SELECT org_code, stat_year,
       (sum(whole1) FILTER (member2 = '件数'))::BIGINT AS accidents,
       (sum(whole1) FILTER (member2 = '死者'))::BIGINT AS deaths,
       (sum(whole1) FILTER (member2 = '傷者'))::BIGINT AS injuries
FROM $typed_rows
WHERE on_dashboard AND series = 'accidents' AND member2 IN ('件数', '死者', '傷者')
GROUP BY ALL
