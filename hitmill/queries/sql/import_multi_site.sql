WITH sites AS (FROM site_settings WHERE batch_size >= 1), rules AS (
    SELECT site_id AS scope, 0 AS rule_id, 'path' AS kind, unnest(paths) AS pattern FROM sites
    UNION ALL SELECT site_id, 0, 'extension', unnest(extensions) FROM sites
    UNION ALL SELECT site_id, 0, 'address', unnest(addresses) FROM sites
    UNION ALL SELECT site_id, rule_id, kind, pattern FROM sites JOIN exclusion_rules ON exclude_bots AND kind = 'bot'
), records AS (
    SELECT lines.*, file_id || ':' || line_no AS subject, site_id AS scope
    FROM ${shared/parsed_lines} lines JOIN log_files USING (file_id)
), states AS (
    SELECT file_id, CASE
        WHEN batch_size IS NULL THEN 'misconfigured' WHEN NOT readable THEN 'unreadable'
        WHEN bool_or(verdict IN ('malformed', 'error')) THEN 'rejected' ELSE 'accepted'
    END AS state, CAST(site_id AS TEXT) AS idsite, count(verdict) AS found,
        count(*) FILTER (verdict = 'kept') AS to_submit,
        (to_submit + batch_size - 1) // batch_size AS batches
    FROM log_files LEFT JOIN sites USING (site_id) LEFT JOIN ${shared/filter_chain} USING (file_id)
    GROUP BY file_id, site_id, readable, batch_size
)
SELECT file_id, state, if(state = 'accepted', COLUMNS(* EXCLUDE (file_id, state)), NULL) FROM states
