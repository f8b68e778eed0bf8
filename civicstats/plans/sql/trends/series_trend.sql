SELECT org_code, series, member1, member2, count(*) AS months, avg(y) AS mean_amount, regr_slope(y, x) AS slope_per_year
FROM (
    SELECT org_code, series, member1, member2,
           stat_month[1:4]::INTEGER - 2020 + (stat_month[6:7]::INTEGER - 1) / 12 AS x,
           avg(number1::DOUBLE) AS y
    FROM $typed_rows WHERE has_month AND number1 IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
HAVING count(*) >= 2
