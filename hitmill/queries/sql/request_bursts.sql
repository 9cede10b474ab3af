WITH taken AS MATERIALIZED (FROM ${shared/located_requests} WHERE instant IS NOT NULL AND client_ip <> ''), bursts AS (
    SELECT a.record_id, a.client_ip, a.instant, count(*) AS burst
    FROM taken a JOIN taken b ON a.client_ip = b.client_ip AND b.seconds BETWEEN a.seconds AND a.seconds + 59
    GROUP BY ALL
)
SELECT client_ip, max(burst) AS peak_requests, first(instant ORDER BY burst DESC, instant) AS peak_start,
    count(*) AS requests
FROM bursts
GROUP BY client_ip
HAVING peak_requests >= 10
