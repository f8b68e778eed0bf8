WITH counted AS (
    SELECT org_code, series,
           if('stat_year' IN own, stat_year, NULL) AS year, if('stat_month' IN own, stat_month, NULL) AS month,
           if('member1' IN own, member1, NULL) AS label1, if('member2' IN own, member2, NULL) AS label2,
           count(*) AS copies, count(DISTINCT (value1, value2, value3)) > 1 AS is_conflicting
    FROM stat_rows JOIN (SELECT series, list(slot) AS own FROM $key_dimensions GROUP BY ALL) USING (series)
    GROUP BY ALL
), labelled AS (
    SELECT *, MAP {'stat_year': year, 'stat_month': month, 'member1': label1, 'member2': label2} AS by_slot FROM counted
), relationships AS (
    FROM $implied_references
), parents AS (
    SELECT DISTINCT org_code, parent_series, [by_slot[slot] FOR slot IN parent_slots] AS key, true AS is_there
    FROM labelled JOIN relationships ON labelled.series = parent_series
    WHERE list_count(key) = len(key)
), verdicts AS (
    SELECT *, copies > 1 AS is_broken FROM labelled
    UNION ALL BY NAME
    SELECT *, is_there IS NULL AS is_broken
    FROM (SELECT *, [by_slot[slot] FOR slot IN slots] AS key FROM labelled JOIN relationships USING (series))
    LEFT JOIN parents USING (org_code, parent_series, key)
)
SELECT org_code, series, parent_series, count(*) AS key_count, sum(copies)::BIGINT AS row_count,
       count(*) FILTER (is_broken) AS broken_keys, sum(if(is_broken, copies, 0))::BIGINT AS broken_rows,
       count(*) FILTER (is_broken AND is_conflicting) AS conflicting_keys,
       min('{' || concat_ws(',', '"stat_year":' || to_json(year), '"stat_month":' || to_json(month),
                            '"member1":' || to_json(label1), '"member2":' || to_json(label2)) || '}')
           FILTER (is_broken) AS example
FROM verdicts
GROUP BY ALL
