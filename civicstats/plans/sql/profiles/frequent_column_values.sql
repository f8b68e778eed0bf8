-- The exact columns of column_profile_refresh: the values in over a thousandth of a column, after each load.
SELECT profile_version, series, column_name, cell_text, count(*) AS frequency,
       sum(count(*)) OVER (PARTITION BY profile_version, series, column_name)::BIGINT AS cells
FROM (
    UNPIVOT (
        SELECT * EXCLUDE (org_code, loaded_at), unnest(if(loaded_at < '2020-01-01', [1, 2], [2])) AS profile_version
        FROM stat_rows
    )
    ON COLUMNS(* EXCLUDE (series, profile_version)) INTO NAME column_name VALUE cell_text
)
WHERE regexp_matches(cell_text, '[^\t-\r\x{85}\p{Z}]')
GROUP BY profile_version, series, column_name, cell_text
QUALIFY frequency * 1000 > cells
