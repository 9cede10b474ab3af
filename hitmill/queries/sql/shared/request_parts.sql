-- The rows of `records` with their URI, path, client and the client's address value.
WITH repaired AS (
    SELECT *, if(starts_with(request_uri, '//'), replace(request_uri, '//', '/'), coalesce(request_uri, '')) AS uri,
        regexp_replace(regexp_replace(regexp_replace(
            uri, '^[\x00-\x20]+', ''), '[\t\r\n]', '', 'g'), '^[A-Za-z][A-Za-z0-9+.-]*:', '') AS schemeless,
        regexp_extract(schemeless, '^//([^/?#]*)', 1) AS uri_host,
        regexp_extract(uri_host, '^(?:[^\[\]]*@)?\[([^%]*)(%[^%\[\]]+)?\](:[^\[\]]*)?$', 1) AS bracketed,
        string_split(http_x_forwarded_for, ', ')[1] AS first_hop,
        regexp_replace(first_hop, '^([^%]*:[^%]*)%[^%/]+$', '\1') AS unscoped_hop
    FROM records
), address_texts AS (
    SELECT unnest([bracketed, unscoped_hop, remote_addr]) AS text FROM repaired
), known AS MATERIALIZED ${shared/address_bits}, located AS (
    SELECT *, coalesce(unscoped_hop IN (SELECT text FROM known), false) AS hop_valid,
        CASE WHEN NOT regexp_matches(uri_host, '[\[\]]') OR bracketed IN (SELECT text FROM known WHERE family = 6)
            THEN regexp_replace(regexp_replace(regexp_replace(
                schemeless, '^//[^/?#]*', ''), '(?s)[?#].*', ''), ';[^/]*$', '')
        END AS path
    FROM repaired
)
SELECT located.*, if(hop_valid, first_hop, remote_addr) AS client_ip, family, parts, bits
FROM located LEFT JOIN known ON text = if(hop_valid, first_hop, remote_addr)
