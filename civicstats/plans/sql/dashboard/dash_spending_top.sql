SELECT *, row_number() OVER (PARTITION BY org_code ORDER BY yen DESC, category)::INTEGER AS spend_rank
FROM (
    SELECT org_code, stat_year, member1 AS category, sum(whole1)::BIGINT AS yen,
           (sum(sum(whole1)) OVER (PARTITION BY org_code, stat_year))::BIGINT AS year_total
    FROM $typed_rows
    WHERE on_dashboard AND series = 'spending'
    GROUP BY org_code, stat_year, member1
    QUALIFY stat_year = max(stat_year) OVER (PARTITION BY org_code)
)
WHERE category IS NOT NULL AND yen IS NOT NULL
QUALIFY spend_rank <= 8
