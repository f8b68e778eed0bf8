SELECT *,
       CASE WHEN min(loaded_at) OVER same_key >= TIMESTAMP '2020-01-01' THEN 'inserted'
            WHEN max(loaded_at) OVER same_key < TIMESTAMP '2020-01-01' THEN 'untouched'
            ELSE 'updated' END AS action
FROM stat_rows
WINDOW same_key AS (PARTITION BY org_code, series, stat_year, stat_month, member1, member2)
QUALIFY row_number() OVER (
    same_key ORDER BY loaded_at DESC, value1 DESC, value2 DESC NULLS LAST, value3 DESC NULLS LAST
) = 1
