SELECT org_code, stat_year, stat_month, member1 AS kind, number1::DOUBLE AS rate
FROM $typed_rows
WHERE on_dashboard AND series = 'jobs' AND member1 IN ('有効求人倍率', '就職率', '充足率')
