WITH pages AS (
    SELECT page_id, org_code, json_extract(if(json_valid(body), body, NULL), '$.result.results[*]') AS packages
    FROM portal_pages
), packages AS (
    SELECT page_id, org_code, generate_subscripts(packages, 1) - 1 AS package_pos, unnest(packages) AS package
    FROM pages
), resources AS (
    SELECT *, generate_subscripts(json_extract(package, '$.resources[*]'), 1) - 1 AS resource_pos,
           unnest(json_extract(package, '$.resources[*]')) AS resource
    FROM packages
)
SELECT page_id, package_pos::INTEGER AS package_pos, resource_pos::INTEGER AS resource_pos, org_code,
       package ->> 'name' AS package_name, package ->> 'title' AS package_title,
       resource ->> 'id' AS resource_id, resource ->> 'name' AS resource_name,
       resource ->> 'format' AS resource_format, resource ->> 'url' AS resource_url,
       coalesce(upper(resource_format) = 'CSV'
                AND regexp_matches(resource_url, '[^\t-\r\x{85}\p{Z}]'), false) AS loadable
FROM resources
