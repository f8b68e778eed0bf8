WITH dimensions AS (
    SELECT series, slot, list(total_member) AS totals, coalesce(bool_or(keep_apart), false) AS is_kept
    FROM semantic_model LEFT JOIN semantic_flags USING (entry_name) WHERE entry_kind = 'dimension' GROUP BY ALL
), cells AS (
    SELECT org_code, fact, default_agg, stat_year, stat_month, member1, member2, fact_value,
           EXISTS (
               FROM semantic_model AS own
               JOIN semantic_model AS twin USING (series, slot)
               JOIN semantic_flags AS flag ON flag.entry_name = twin.entry_name
               WHERE own.entry_name = fact AND flag.is_level
           ) AS is_level,
           if(one.is_kept, member1, NULL) AS label1,
           if(two.is_kept, member2, NULL) AS label2,
           coalesce(NOT one.is_kept AND list_contains(one.totals, member1), false)::INTEGER
               + coalesce(NOT two.is_kept AND list_contains(two.totals, member2), false)::INTEGER AS depth
    FROM $fact_cells AS cell
    LEFT JOIN (FROM dimensions WHERE slot = 'member1') AS one USING (series)
    LEFT JOIN (FROM dimensions WHERE slot = 'member2') AS two USING (series)
    WHERE regexp_full_match(stat_year, '[0-9]{4}')
), counted AS (
    SELECT *, if(depth = max(depth) FILTER (fact_value IS NOT NULL) OVER month, fact_value, NULL) AS value
    FROM cells
    WINDOW month AS (PARTITION BY org_code, fact, stat_year, stat_month, label1, label2)
), lines AS (
    SELECT * EXCLUDE (fact_value, value), sum(value) AS total, avg(value) AS mean, count(value) AS deliveries
    FROM counted GROUP BY ALL
), months AS (
    SELECT org_code, fact, default_agg, is_level, stat_year, stat_month, label1, label2,
           sum(total) AS total, sum(deliveries) AS cells, sum(mean) AS level, max(deliveries) AS weight
    FROM lines GROUP BY ALL
)
SELECT org_code, fact AS metric, stat_year, label1 AS member1, label2 AS member2,
       CASE WHEN any_value(is_level) THEN sum(level * weight) / sum(weight)
            WHEN any_value(default_agg) = 'avg' THEN sum(total) / sum(cells)
            ELSE sum(total) END AS amount,
       count(total) FILTER (regexp_full_match(stat_month, '[0-9]{4}-(0[1-9]|1[0-2])')) AS months
FROM months
GROUP BY ALL
