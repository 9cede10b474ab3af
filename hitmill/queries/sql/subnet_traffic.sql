SELECT if(family = 4, regexp_replace(client_ip, '\d+$', '0/24'), array_to_string(parts[1:3], ':') || '::/48') AS subnet,
    count(*) AS requests, count(DISTINCT bits) AS addresses, count(bot_rule) AS bot_requests,
    count(address_rule) AS excluded_requests, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes
FROM ${shared/judged_requests}
WHERE bits IS NOT NULL
GROUP BY ALL
