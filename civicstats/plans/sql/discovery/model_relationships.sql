WITH headers AS (
    SELECT series, source_name, arg_min(slot, entry_name) AS slot
    FROM (
        SELECT * REPLACE (list_position(['stat_year', 'stat_month', 'member1', 'member2'], slot) AS slot)
        FROM semantic_model WHERE entry_kind = 'dimension'
    )
    WHERE slot > 0 GROUP BY ALL
), links AS (
    SELECT a.series AS left_series, b.series AS right_series, list(source_name ORDER BY source_name) AS join_columns,
           list(a.slot ORDER BY source_name) AS left_slots, list(b.slot ORDER BY source_name) AS right_slots
    FROM headers a JOIN headers b USING (source_name) WHERE a.series < b.series GROUP BY ALL
), sides AS (
    SELECT org_code, left_series, right_series, join_columns, cells, series = left_series AS is_left,
           list_select(cells, if(series = left_series, left_slots, right_slots)) AS key
    FROM (SELECT DISTINCT org_code, series, [stat_year, stat_month, member1, member2] AS cells FROM stat_rows)
    JOIN links ON series IN (left_series, right_series)
), partners AS (
    SELECT org_code, left_series, right_series, count(DISTINCT a.cells) AS lefts, count(DISTINCT b.cells) AS rights,
           count(*) AS pairs
    FROM sides a JOIN sides b USING (org_code, left_series, right_series, key)
    WHERE a.is_left AND NOT b.is_left AND list_count(key) = len(key) GROUP BY ALL
)
SELECT org_code, left_series, right_series, join_columns, left_records, right_records,
       coalesce(lefts, 0) AS left_matched, coalesce(rights, 0) AS right_matched, coalesce(pairs, 0) AS joined_rows,
       CASE WHEN pairs IS NULL THEN 'none'
            ELSE if(pairs > rights, 'many', 'one') || '_to_' || if(pairs > lefts, 'many', 'one') END AS cardinality
FROM (
    SELECT org_code, left_series, right_series, join_columns,
           count(*) FILTER (is_left) AS left_records, count(*) FILTER (NOT is_left) AS right_records
    FROM sides GROUP BY ALL
)
LEFT JOIN partners USING (org_code, left_series, right_series)
WHERE left_records > 0 AND right_records > 0
