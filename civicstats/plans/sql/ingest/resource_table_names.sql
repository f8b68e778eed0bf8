WITH parts AS (
    SELECT *,
           regexp_replace(regexp_replace(coalesce(resource_name, ''), '(?i)[.]csv$', ''),
                          '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS base,
           upper(nullif(regexp_extract(base, '^([A-Za-z0-9]+)_', 1), '')) AS code,
           rtrim(regexp_replace(upper(coalesce(package_name, '')), '[^A-Z0-9_]', '_', 'g')[1:30], '_') AS identifier
    FROM $manifest_resources
    WHERE upper(resource_format) = 'CSV'
), named AS (
    SELECT page_id, package_pos, resource_pos, org_code,
           CASE WHEN code IS NOT NULL THEN 'code' WHEN name_key IS NOT NULL THEN 'name' ELSE 'package' END AS name_rule,
           coalesce(table_name, code, regexp_replace(identifier, '^([0-9])', 'T_\1')) AS table_name
    FROM parts LEFT JOIN table_name_map ON name_key = coalesce(code, base)
)
SELECT *, count(*) OVER same_name AS claimants,
       row_number() OVER (same_name ORDER BY page_id DESC, package_pos DESC, resource_pos DESC) = 1 AS is_last
FROM named
WINDOW same_name AS (PARTITION BY org_code, table_name)
