WITH figures AS (
    SELECT if(series = 'jobs', 'vacancy', series) || '_recent' AS source, * FROM $recent_indicators
    UNPIVOT INCLUDE NULLS (figure FOR measure IN (amount))
    UNION ALL BY NAME SELECT 'tram_annual' AS source, * FROM $tram_annual
    UNPIVOT INCLUDE NULLS (figure FOR measure IN (riders, revenue))
    UNION ALL BY NAME SELECT 'tram_pass_share' AS source, * FROM $tram_pass_share
    UNPIVOT INCLUDE NULLS (figure FOR measure IN (pass_riders, non_pass_riders, total_riders, pass_pct))
    UNION ALL BY NAME SELECT 'fire_annual' AS source, * FROM $fire_annual
    UNPIVOT INCLUDE NULLS (figure FOR measure IN (fire_cases, fire_damage))
    UNION ALL BY NAME SELECT 'waste_recent' AS source, * FROM $waste_recent
    UNPIVOT INCLUDE NULLS (figure FOR measure IN (tonnes))
    UNION ALL BY NAME SELECT 'spending_by_category' AS source, * FROM $spending_by_category
    UNPIVOT INCLUDE NULLS (figure FOR measure IN (yen))
    UNION ALL BY NAME SELECT 'museum_zoo_monthly' AS source, * FROM $museum_zoo_monthly
    UNPIVOT INCLUDE NULLS (figure FOR measure IN (museum_visitors, zoo_visitors))
    UNION ALL BY NAME SELECT 'museum_zoo_annual' AS source, * FROM $museum_zoo_annual
    UNPIVOT INCLUDE NULLS (figure FOR measure IN (museum_visitors, zoo_visitors))
    UNION ALL BY NAME SELECT 'population_vitals' AS source, * FROM $population_vitals
    UNPIVOT INCLUDE NULLS (figure FOR measure IN (population, births, deaths, population_change))
    UNION ALL BY NAME SELECT 'tram_vs_airport' AS source, * FROM $tram_vs_airport
    UNPIVOT INCLUDE NULLS (figure FOR measure IN (tram_riders, airport_passengers))
    UNION ALL BY NAME SELECT 'fire_vs_accidents' AS source, * FROM $fire_vs_accidents
    UNPIVOT INCLUDE NULLS (figure FOR measure IN (fire_cases, fire_damage, accidents, road_deaths))
    UNION ALL BY NAME SELECT 'population_vs_waste' AS source, * FROM $population_vs_waste
    UNPIVOT INCLUDE NULLS (figure FOR measure IN (avg_population, waste_tonnes))
)
SELECT question_id, source, measure, stat_year, stat_month, category AS member1,
       coalesce(recency, spend_rank) AS answer_rank, figure::DOUBLE AS amount
FROM $question_verified_match AS matched
JOIN (SELECT DISTINCT question_id, org_code FROM user_questions) AS asked USING (question_id)
JOIN figures ON figures.org_code = asked.org_code AND source = verified_query
WHERE similarity >= 0.65
