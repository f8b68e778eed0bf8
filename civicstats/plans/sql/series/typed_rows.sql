-- The statistical rows with each value cell as a decimal (numberN) and rounded to an integer (wholeN).
SELECT *,
       round(number1)::BIGINT AS whole1,
       round(number2)::BIGINT AS whole2,
       regexp_full_match(stat_year, '[0-9]{4}') AS has_year,
       regexp_full_match(stat_month, '[0-9]{4}-(0[1-9]|1[0-2])') AS has_month,
       stat_year IN ('2015', '2016', '2017', '2018', '2019', '2020', '2021') AS on_dashboard
FROM (
    SELECT *,
           nullif(regexp_extract(value1, '^ *(-?[0-9]{1,15}([.][0-9]+)?) *$', 1), '')::DECIMAL(34, 18) AS number1,
           nullif(regexp_extract(value2, '^ *(-?[0-9]{1,15}([.][0-9]+)?) *$', 1), '')::DECIMAL(34, 18) AS number2,
           nullif(regexp_extract(value3, '^ *(-?[0-9]{1,15}([.][0-9]+)?) *$', 1), '')::DECIMAL(34, 18) AS number3
    FROM stat_rows
)
