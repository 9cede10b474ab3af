WITH members AS (
    SELECT file_id, line_no, map_from_entries(list((key, value))) AS m, list(key) FILTER (type = 'NULL') AS nulls
    FROM ${shared/json_members}
    GROUP BY ALL
)
SELECT file_id, line_no, line, coalesce(nulls, []) AS null_keys, text IS NOT NULL AS parsed,
    m['request_id'] AS request_id, m['time_iso8601'] AS time_iso8601, m['remote_addr'] AS remote_addr,
    m['http_x_forwarded_for'] AS http_x_forwarded_for, m['scheme'] AS scheme, m['http_host'] AS http_host,
    m['request_uri'] AS request_uri, m['status'] AS status, m['bytes_sent'] AS bytes_sent,
    m['request_time'] AS request_time, m['http_referer'] AS http_referer, m['http_user_agent'] AS http_user_agent,
    m['http_accept'] AS http_accept, m['geoip_country_code'] AS geoip_country_code, m['geoip_city'] AS geoip_city,
    m['geoip_latitude'] AS geoip_latitude, m['geoip_longitude'] AS geoip_longitude
FROM log_lines LEFT JOIN ${shared/json_objects} USING (file_id, line_no) LEFT JOIN members USING (file_id, line_no)
