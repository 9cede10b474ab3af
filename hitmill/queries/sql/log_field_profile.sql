WITH members AS ${shared/json_members}, expected AS (
    SELECT file_id, line_no, unnest([
        'request_id', 'time_iso8601', 'remote_addr', 'http_x_forwarded_for', 'scheme', 'http_host', 'request_uri',
            'status',
        'bytes_sent', 'request_time', 'http_referer', 'http_user_agent', 'http_accept', 'geoip_country_code',
            'geoip_city',
        'geoip_latitude', 'geoip_longitude'
    ]) AS key
    FROM ${shared/json_objects}
)
SELECT key AS field, CASE
    WHEN type IS NULL THEN 'missing' WHEN type = 'VARCHAR' THEN 'string'
    WHEN type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(type) ELSE 'number'
END AS json_type, count(*) AS n_lines, count(DISTINCT file_id) AS n_files, min(file_id) AS first_file_id
FROM members FULL JOIN expected USING (file_id, line_no, key)
GROUP BY ALL
