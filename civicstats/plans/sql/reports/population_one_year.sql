SELECT org_code, stat_month, member1 AS sex, value1 AS people_text,
       row_number() OVER (
           PARTITION BY org_code ORDER BY stat_month NULLS LAST, member1 NULLS LAST, value1 NULLS LAST
       )::INTEGER AS row_no
FROM stat_rows
WHERE series = 'population' AND stat_year = '2023'
QUALIFY row_no <= 12
