WITH held AS (
    SELECT org_code, chunk_id, change_id AS held_id, chunk_text IS NOT NULL AS is_held,
           coalesce(len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
                    AND list_max([abs(x) FOR x IN embedding]) > 0, false) AS has_vector
    FROM chunk_changes WHERE changed_at < TIMESTAMP '2024-12-01'
    QUALIFY row_number() OVER (PARTITION BY org_code, chunk_id ORDER BY change_id DESC) = 1
), chunks AS (
    SELECT org_code, coalesce(any_value(is_held), false) AS is_indexed, any_value(has_vector) AS has_vector,
           arg_max(chunk_text IS NOT NULL, change_id) AS is_present,
           min(changed_at) FILTER (held_id IS NULL OR change_id > held_id) AS waiting_since
    FROM chunk_changes LEFT JOIN held USING (org_code, chunk_id)
    GROUP BY org_code, chunk_id
), report AS (
    SELECT org_code,
           count(*) FILTER (is_indexed AND waiting_since IS NULL) AS current,
           count(*) FILTER (NOT is_indexed AND is_present) AS missing,
           count(waiting_since) FILTER (is_indexed AND is_present) AS outdated,
           count(*) FILTER (is_indexed AND NOT is_present) AS lingering,
           count(*) FILTER (is_indexed AND NOT has_vector) AS without_vector,
           min(waiting_since) FILTER (is_indexed OR is_present) AS pending_since
    FROM chunks GROUP BY org_code
)
SELECT *, lag_hours > 24 AS is_overdue
FROM (
    SELECT *, coalesce(epoch((SELECT max(changed_at) FROM chunk_changes) - pending_since) / 3600, 0) AS lag_hours
    FROM report
)
