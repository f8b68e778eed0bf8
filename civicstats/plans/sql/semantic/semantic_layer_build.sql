SELECT org_code, series, stat_year, stat_month, member1, member2, fact, fact_value, cell_state,
       coalesce(list_bool_or([by_slot[total.slot] = total.label FOR total IN totals]), false) AS is_total
FROM $fact_cells
LEFT JOIN (
    SELECT series, list({'slot': slot, 'label': total_member}) AS totals
    FROM semantic_model WHERE entry_kind = 'dimension' GROUP BY ALL
) USING (series)
