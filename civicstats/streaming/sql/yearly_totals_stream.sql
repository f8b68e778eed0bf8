SELECT org_code, series, stat_year, member1, member2, count(*) AS row_count, count(number1) AS value_count,
       sum(number1)::DOUBLE AS amount, max(loaded_at) AS last_loaded_at
FROM $typed_rows
WHERE has_year
GROUP BY ALL
