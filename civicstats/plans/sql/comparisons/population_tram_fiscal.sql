SELECT org_code,
       stat_month[1:4]::INTEGER - (stat_month[6:7] < '04')::INTEGER AS fiscal_year,
       count(*) AS months,
       avg(population) AS mean_population,
       sum(riders)::BIGINT AS tram_riders,
       sum(riders) / nullif(avg(population), 0) AS rides_per_resident
FROM $population_and_riders
GROUP BY ALL
