WITH delays AS (
    SELECT http_host, CAST(floor(epoch(received_at)) AS BIGINT) - seconds AS delay,
        list_min([bound FOR bound IN [60, 600, 7200, 86400, 604800] IF delay <= bound]) AS within_seconds,
        cume_dist() OVER (PARTITION BY http_host ORDER BY delay) AS arrived
    FROM ${shared/typed_requests}
    WHERE instant IS NOT NULL
)
SELECT http_host, within_seconds, count(*) AS requests, max(delay) AS longest_delay, max(arrived) AS arrived_share
FROM delays
GROUP BY ALL
