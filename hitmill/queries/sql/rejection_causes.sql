WITH records AS (
    SELECT *, file_id || ':' || line_no AS subject, 0 AS scope
    FROM ${shared/parsed_lines}
    WHERE file_id IN (SELECT file_id FROM log_files WHERE readable)
), rules AS (SELECT *, 0 AS scope FROM exclusion_rules), explained AS (
    SELECT file_id, line_no, verdict, CASE
        WHEN verdict = 'malformed' THEN 'not one JSON object'
        WHEN verdict <> 'error' THEN NULL
        WHEN 'request_uri' IN null_keys THEN 'request_uri is null'
        WHEN path IS NULL THEN 'request_uri has a malformed host'
        WHEN http_x_forwarded_for IS NULL THEN 'http_x_forwarded_for is missing'
        WHEN remote_addr IS NULL AND 'remote_addr' NOT IN null_keys THEN 'remote_addr is missing'
        WHEN unparsable THEN 'client address is unparsable'
        WHEN request_uri IS NULL THEN 'request_uri is missing'
        WHEN 'http_accept' IN null_keys THEN 'http_accept is null'
        ELSE 'geoip_country_code is missing'
    END AS reason
    FROM ${shared/filter_chain}
), by_file AS (
    SELECT file_id, count(DISTINCT reason) = 1 AS sole, count(*) FILTER (verdict = 'kept') AS hits,
        min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line
    FROM explained
    GROUP BY file_id
)
SELECT reason, count(*) AS bad_lines, count(DISTINCT file_id) AS files,
    count(DISTINCT file_id) FILTER (sole) AS sole_cause_files,
    CAST(sum(if(sole AND line_no = first_bad_line, hits, 0)) AS BIGINT) AS recoverable_hits,
    min(file_id) AS example_file_id, first(line_no ORDER BY file_id, line_no) AS example_line_no
FROM explained JOIN by_file USING (file_id)
WHERE reason IS NOT NULL
GROUP BY reason
