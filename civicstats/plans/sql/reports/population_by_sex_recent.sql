SELECT org_code, stat_month, member1 AS sex, whole1 AS people,
       row_number() OVER (
           PARTITION BY org_code ORDER BY stat_month DESC, member1 NULLS LAST, whole1 DESC NULLS LAST
       )::INTEGER AS recency
FROM $typed_rows
WHERE series = 'population' AND has_month
QUALIFY recency <= 24
