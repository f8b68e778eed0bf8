SELECT org_code, series, column_name, cell_text, count(*) AS frequency,
       row_number() OVER (
           PARTITION BY org_code, series, column_name ORDER BY count(*) DESC, cell_text
       )::INTEGER AS value_rank
FROM stat_rows
UNPIVOT (cell_text FOR column_name IN (stat_year, stat_month, member1, member2, value1, value2, value3))
WHERE regexp_matches(cell_text, '[^\t-\r\x{85}\p{Z}]')
GROUP BY org_code, series, column_name, cell_text
QUALIFY value_rank <= 5
