WITH collected AS (
    SELECT org_code, stat_year, member2 AS kind, number1
    FROM $typed_rows
    WHERE on_dashboard AND series = 'waste' AND member1 = '収集および搬入量' AND member2 IS NOT NULL
)
SELECT org_code, kind, stat_year, kind_rank, sum(number1)::DOUBLE AS tonnes
FROM collected
JOIN (
    SELECT org_code, kind,
           row_number() OVER (PARTITION BY org_code ORDER BY coalesce(sum(number1), 0) DESC, kind)::INTEGER AS kind_rank
    FROM collected GROUP BY org_code, kind
) USING (org_code, kind)
WHERE kind_rank <= 5
GROUP BY ALL
