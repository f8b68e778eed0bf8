-- Every statistical row once per fact of its series, with that fact's cell and value.
SELECT *,
       if(data_type = 'int', round(number)::DOUBLE, number::DOUBLE) AS fact_value,
       CASE WHEN number IS NOT NULL THEN 'ok'
            WHEN regexp_matches(cell, '[^\t-\r\x{85}\p{Z}]') THEN 'rejected'
            ELSE 'blank' END AS cell_state
FROM (
    SELECT source.*, entry_name AS fact, data_type, default_agg, by_slot[slot] AS cell,
           nullif(regexp_extract(cell, '^ *(-?[0-9]{1,15}([.][0-9]+)?) *$', 1), '')::DECIMAL(34, 18) AS number
    FROM $slotted_rows AS source
    JOIN semantic_model USING (series)
    WHERE entry_kind = 'fact'
)
