WITH RECURSIVE crawls AS MATERIALIZED (
    SELECT http_user_agent AS agent, client_ip, count(*) AS requests
    FROM ${shared/judged_requests}
    WHERE bot_rule IS NOT NULL AND bits IS NOT NULL
    GROUP BY ALL
), reachable(client_ip, other) AS (
    SELECT client_ip, client_ip FROM crawls
    UNION
    SELECT r.client_ip, b.client_ip FROM reachable r JOIN crawls a ON a.client_ip = r.other JOIN crawls b USING (agent)
), members AS (
    SELECT client_ip, min(other) AS fleet FROM reachable GROUP BY client_ip
)
FROM members JOIN (
    SELECT fleet, count(DISTINCT client_ip) AS fleet_addresses, count(DISTINCT agent) AS fleet_agents,
        CAST(sum(requests) AS BIGINT) AS fleet_requests
    FROM members JOIN crawls USING (client_ip)
    GROUP BY fleet
) USING (fleet)
