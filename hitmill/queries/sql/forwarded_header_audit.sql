WITH forwarded AS MATERIALIZED (
    SELECT *, string_split(http_x_forwarded_for, ',') AS hops
    FROM ${shared/located_requests}
    WHERE http_x_forwarded_for NOT IN ('', '-')
), address_texts AS (
    SELECT record_id, trim(unnest(hops), ' ') AS text FROM forwarded
), with_valid_hop AS (
    SELECT record_id FROM address_texts JOIN ${shared/address_bits} USING (text)
)
SELECT remote_addr, count(*) AS requests, count(*) FILTER (NOT hop_valid) AS fallbacks,
    count(*) FILTER (NOT hop_valid AND record_id IN (FROM with_valid_hop)) AS recoverable,
    count(DISTINCT first_hop) FILTER (hop_valid) AS clients, max(len(hops)) AS max_hops
FROM forwarded
GROUP BY remote_addr
