SELECT http_host, day, verdict, count(*) AS requests, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes,
    count(DISTINCT client_ip) AS clients, count(*) / sum(count(*)) OVER (PARTITION BY http_host, day) AS share
FROM ${shared/judged_requests}
GROUP BY http_host, day, verdict
