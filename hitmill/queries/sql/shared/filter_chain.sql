-- The rows of records(subject, scope, parsed, null_keys, log fields) with their verdict under `rules`.
WITH subjects AS MATERIALIZED ${shared/request_parts}, first_rules AS (
    SELECT subject, min(rule_id) FILTER (kind = 'path') AS path_rule,
        min(rule_id) FILTER (kind = 'extension') AS extension_rule,
        min(rule_id) FILTER (kind = 'bot') AS bot_rule, min(rule_id) FILTER (kind = 'address') AS address_rule
    FROM ${shared/rule_matches}
    GROUP BY subject
), matched AS (
    SELECT *, bits IS NULL AND scope IN (SELECT scope FROM ${shared/networks}) AS unparsable
    FROM subjects LEFT JOIN first_rules USING (subject)
)
SELECT *, CASE
    WHEN NOT parsed THEN 'malformed'
    WHEN path IS NULL OR 'request_uri' IN null_keys THEN 'error'
    WHEN path_rule IS NOT NULL THEN 'path'
    WHEN extension_rule IS NOT NULL THEN 'extension'
    WHEN bot_rule IS NOT NULL THEN 'bot'
    WHEN http_x_forwarded_for IS NULL OR (remote_addr IS NULL AND 'remote_addr' NOT IN null_keys) OR unparsable
        THEN 'error'
    WHEN address_rule IS NOT NULL THEN 'address'
    WHEN request_uri IS NULL OR geoip_country_code IS NULL OR 'http_accept' IN null_keys THEN 'error'
    ELSE 'kept'
END AS verdict, {
    url: coalesce(scheme, 'None') || '://' || coalesce(http_host, 'None') || uri, urlref: http_referer,
        ua: http_user_agent,
    dimension1: replace(coalesce(http_accept, ''), '+', '%2b'), dimension2: status, cdt: time_iso8601, cip: client_ip,
    country: lower(geoip_country_code), city: geoip_city, lat: geoip_latitude, long: geoip_longitude,
    pf_srv: request_time, bw_bytes: bytes_sent, apiv: '1', rec: '1', idsite: '1', queuedtracking: '0', dp: '1'
} AS hit
FROM matched
