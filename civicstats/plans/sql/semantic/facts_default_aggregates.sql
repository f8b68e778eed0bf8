SELECT org_code, fact, stat_year, member1, member2,
       if(any_value(default_agg) = 'avg', avg(fact_value), sum(fact_value)) AS amount,
       count(fact_value) AS value_count
FROM $fact_cells
WHERE regexp_full_match(stat_year, '[0-9]{4}')
GROUP BY ALL
