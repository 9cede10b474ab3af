SELECT record_id, request_id, verdict,
    if(verdict = 'error', NULL, coalesce(path_rule, extension_rule, bot_rule, address_rule)) AS rule_id
FROM ${shared/judged_requests}
