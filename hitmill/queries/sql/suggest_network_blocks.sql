WITH unblocked AS MATERIALIZED (
    SELECT bot_rule, if(family = 4, client_ip, array_to_string(parts, ':')) AS address,
        if(family = 4, regexp_replace(client_ip, '\d+$', '0/24'), array_to_string(parts[1:3], ':') || '::/48') AS subnet
    FROM ${shared/judged_requests}
    WHERE bits IS NOT NULL AND address_rule IS NULL
), qualifying AS (
    SELECT subnet, address, count(DISTINCT address) AS addresses, count(*) AS requests, count(bot_rule) AS bot_requests
    FROM unblocked
    GROUP BY subnet, ROLLUP (address)
    HAVING requests >= 20 AND bot_requests * 10 >= requests * 9 AND (grouping(address) = 0 OR addresses > 1)
)
SELECT coalesce(address, subnet) AS block, addresses, requests, bot_requests, requests - bot_requests AS other_requests
FROM qualifying
WHERE address IS NULL OR subnet NOT IN (SELECT subnet FROM qualifying WHERE address IS NULL)
