SELECT org_code, series, member1, member2, stat_month, total::DOUBLE AS amount,
       lag(stat_month) OVER line AS previous_month,
       (total - lag(total) OVER line)::DOUBLE AS amount_change
FROM (
    SELECT org_code, series, member1, member2, stat_month, sum(round(number1, 4)) AS total
    FROM $typed_rows WHERE has_month GROUP BY ALL
)
WINDOW line AS (PARTITION BY org_code, series, member1, member2 ORDER BY stat_month)
