SELECT org_code, series, stat_year, stat_month,
       if(series = 'jobs', number1::DOUBLE, whole1::DOUBLE) AS amount,
       row_number() OVER (
           PARTITION BY org_code, series ORDER BY stat_year DESC, stat_month DESC, amount DESC NULLS LAST
       )::INTEGER AS recency
FROM $monthly_rows
WHERE (series IN ('population', 'tram') AND member1 = '総数') OR (series = 'jobs' AND member1 = '有効求人倍率')
QUALIFY recency <= 24
