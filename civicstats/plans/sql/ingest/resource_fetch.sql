WITH RECURSIVE answers AS (
    SELECT url AS final_url, http_status, redirect_to, octet_length(content) AS size
    FROM portal_downloads
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY url)
), urls AS (
    SELECT DISTINCT regexp_replace(resource_url, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS url
    FROM $manifest_resources
    WHERE loadable
), walks AS (
    SELECT url, url AS final_url, 0 AS redirects FROM urls
    UNION ALL
    SELECT url, redirect_to, redirects + 1
    FROM walks JOIN answers USING (final_url)
    WHERE starts_with(final_url, 'https://data.portal.example/')
      AND http_status IS NOT NULL AND redirect_to IS NOT NULL AND redirects < 30
)
SELECT url, final_url, redirects,
       CASE WHEN NOT starts_with(final_url, 'https://data.portal.example/') THEN 'blocked'
            WHEN http_status IS NULL THEN 'unanswered'
            WHEN redirect_to IS NOT NULL THEN 'too_many_redirects'
            WHEN http_status = 200 THEN 'ok'
            ELSE 'http_error' END AS outcome,
       if(outcome = 'ok', size, NULL) AS content_bytes
FROM walks LEFT JOIN answers USING (final_url)
QUALIFY redirects = max(redirects) OVER (PARTITION BY url)
