WITH cells AS $fact_cells
SELECT *
FROM (
    SELECT org_code, fact, count(*) AS cells,
           count(*) FILTER (cell_state = 'blank') AS blank,
           count(*) FILTER (cell_state = 'ok') AS accepted,
           count(*) FILTER (cell_state = 'rejected') AS rejected,
           count(*) FILTER (data_type = 'int' AND number <> round(number)) AS rounded
    FROM cells GROUP BY ALL
)
LEFT JOIN (
    SELECT org_code, fact, cell AS example
    FROM cells WHERE cell_state = 'rejected' GROUP BY org_code, fact, cell
    QUALIFY row_number() OVER (PARTITION BY org_code, fact ORDER BY count(*) DESC, cell) = 1
) USING (org_code, fact)
