SELECT http_host, window_start, count(*) AS requests, count(*) FILTER (status_code >= 500) AS errors,
    errors / requests AS error_rate
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, instant) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM ${shared/typed_requests}
    WHERE instant IS NOT NULL AND status_code IS NOT NULL
)
GROUP BY http_host, window_start
HAVING errors >= 3 AND errors * 5 >= requests
