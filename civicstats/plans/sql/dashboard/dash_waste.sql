SELECT org_code, stat_year, sum(number1)::DOUBLE AS tonnes
FROM $typed_rows
WHERE on_dashboard AND series = 'waste' AND member1 = '収集および搬入量'
GROUP BY ALL
