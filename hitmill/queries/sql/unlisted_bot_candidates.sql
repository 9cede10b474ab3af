SELECT http_user_agent, count(*) AS requests, count(extension_rule) AS asset_requests,
    count(*) FILTER (http_referer NOT IN ('', '-')) AS referred_requests, count(DISTINCT client_ip) AS addresses
FROM ${shared/judged_requests}
WHERE http_user_agent <> '' AND bot_rule IS NULL
GROUP BY http_user_agent
HAVING requests >= 10 AND asset_requests * 20 < requests AND referred_requests * 20 < requests
