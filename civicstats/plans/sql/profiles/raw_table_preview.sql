SELECT * EXCLUDE (loaded_at),
       count(*) OVER same_table AS table_rows,
       row_number() OVER (
           same_table ORDER BY loaded_at, stat_year, stat_month NULLS FIRST, member1 NULLS FIRST, member2 NULLS FIRST,
                               value1, value2 NULLS FIRST, value3 NULLS FIRST
       )::INTEGER AS preview_no
FROM stat_rows
WINDOW same_table AS (PARTITION BY org_code, series)
QUALIFY preview_no <= 10
