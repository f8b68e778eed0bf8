SELECT org_code, count(*) AS months, min(stat_month) AS first_month, max(stat_month) AS last_month,
       if(min(population) < max(population) AND min(riders) < max(riders),
          corr(population, riders), NULL) AS correlation
FROM $population_and_riders
GROUP BY ALL
