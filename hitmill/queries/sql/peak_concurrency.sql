WITH flights AS MATERIALIZED (
    SELECT record_id, http_host, day, seconds * 1000 - ms AS starts, seconds * 1000 AS ends
    FROM ${shared/typed_requests}
    WHERE instant IS NOT NULL AND ms > 0
), levels AS (
    SELECT a.record_id, a.http_host, a.day, a.starts, count(*) AS level
    FROM flights a JOIN flights b
        ON a.http_host IS NOT DISTINCT FROM b.http_host AND a.day = b.day AND b.starts <= a.starts AND a.starts < b.ends
    GROUP BY ALL
)
SELECT http_host, day, count(*) AS requests, max(level) AS peak,
    epoch_ms(first(starts ORDER BY level DESC, starts)) AS peak_at
FROM levels
GROUP BY ALL
