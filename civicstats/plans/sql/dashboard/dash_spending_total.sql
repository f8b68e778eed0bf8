SELECT org_code, stat_year, sum(whole1)::BIGINT AS yen
FROM $typed_rows
WHERE on_dashboard AND series = 'spending'
GROUP BY ALL
