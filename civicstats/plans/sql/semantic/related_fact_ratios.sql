WITH dimensions AS (
    SELECT series, slot, list(total_member) AS totals, coalesce(bool_or(keep_apart), false) AS is_apart
    FROM semantic_model LEFT JOIN semantic_flags USING (entry_name) WHERE entry_kind = 'dimension' GROUP BY ALL
), levels AS (
    SELECT own.entry_name AS fact, bool_or(flag.is_level) AS is_level
    FROM semantic_model AS own
    JOIN semantic_model AS twin USING (series, slot)
    JOIN semantic_flags AS flag ON flag.entry_name = twin.entry_name
    GROUP BY ALL
), sides AS (
    SELECT [series, parent_series] AS reference, true AS is_child, series, slots FROM $implied_references
    UNION ALL
    SELECT [series, parent_series], false, parent_series, parent_slots FROM $implied_references
), cells AS (
    SELECT org_code, reference, is_child, fact, default_agg, stat_year, stat_month, member1, member2, fact_value,
           [by_slot[name] FOR name IN slots] AS key, coalesce(levels.is_level, false) AS is_stock,
           'member1' IN slots OR is_child AND coalesce(one.is_apart, false) AS by1, if(by1, member1, NULL) AS label1,
           'member2' IN slots OR is_child AND coalesce(two.is_apart, false) AS by2, if(by2, member2, NULL) AS label2,
           coalesce(NOT by1 AND list_contains(one.totals, member1), false)::INTEGER
               + coalesce(NOT by2 AND list_contains(two.totals, member2), false)::INTEGER AS depth
    FROM $fact_cells AS cell
    JOIN sides USING (series)
    LEFT JOIN levels USING (fact)
    LEFT JOIN (FROM dimensions WHERE slot = 'member1') AS one USING (series)
    LEFT JOIN (FROM dimensions WHERE slot = 'member2') AS two USING (series)
    WHERE regexp_full_match(stat_year, '[0-9]{4}') AND fact_value IS NOT NULL
), deepest AS (
    FROM cells
    QUALIFY depth = max(depth) OVER (PARTITION BY org_code, reference, fact, stat_year, stat_month, label1, label2)
), lines AS (
    SELECT * EXCLUDE (fact_value), sum(fact_value) AS total, avg(fact_value) AS mean, count(*) AS deliveries
    FROM deepest GROUP BY ALL
), months AS (
    SELECT org_code, reference, is_child, fact, default_agg, is_stock, stat_year, stat_month, key, label1, label2,
           sum(total) AS total, sum(deliveries) AS cells, sum(mean) AS level, max(deliveries) AS weight
    FROM lines WHERE list_count(key) = len(key) GROUP BY ALL
), amounts AS (
    SELECT org_code, reference, is_child, fact, stat_year, key, label1, label2,
           bool_or(is_stock OR default_agg = 'avg') AS is_averaged,
           CASE WHEN any_value(is_stock) THEN sum(level * weight) / sum(weight)
                WHEN any_value(default_agg) = 'avg' THEN sum(total) / sum(cells)
                ELSE sum(total) END AS figure
    FROM months GROUP BY ALL
), years AS (
    SELECT org_code, child.fact, parent.fact AS parent_fact, stat_year, child.label1 AS member1, child.label2 AS member2,
           if(bool_or(child.is_averaged), avg(child.figure), sum(child.figure)) AS amount,
           if(bool_or(parent.is_averaged), avg(parent.figure), sum(parent.figure)) AS parent_amount,
           count(*) AS periods
    FROM (FROM amounts WHERE is_child) AS child
    JOIN (FROM amounts WHERE NOT is_child) AS parent USING (org_code, reference, stat_year, key)
    GROUP BY ALL
)
SELECT *, amount / nullif(parent_amount, 0) AS ratio FROM years
