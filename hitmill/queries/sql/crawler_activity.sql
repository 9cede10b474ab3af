SELECT bot_rule AS rule_id, day, count(*) AS requests, count(DISTINCT client_ip) AS addresses,
    count(DISTINCT path) AS paths,
    CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes, CAST(coalesce(sum(ms), 0) AS BIGINT) AS server_ms,
    count(*) FILTER (path = '/robots.txt') > 0 AS read_robots_txt
FROM ${shared/judged_requests}
WHERE bot_rule IS NOT NULL
GROUP BY ALL
