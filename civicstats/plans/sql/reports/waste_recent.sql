SELECT org_code, stat_year, stat_month, sum(number1)::DOUBLE AS tonnes
FROM $monthly_rows
WHERE series = 'waste' AND member1 = '収集および搬入量'
GROUP BY org_code, stat_year, stat_month
QUALIFY row_number() OVER (PARTITION BY org_code ORDER BY stat_year DESC, stat_month DESC) <= 24
