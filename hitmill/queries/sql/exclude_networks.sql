SELECT record_id, client_ip, CASE WHEN unparsable THEN 'unparsable' WHEN address_rule IS NULL THEN 'passed'
    ELSE 'excluded' END AS outcome
FROM ${shared/judged_requests}
