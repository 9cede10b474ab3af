WITH proposed AS (
    WITH records AS ${shared/typed_requests}, rules AS ${shared/proposed_rules}
    SELECT record_id, verdict AS new_verdict FROM ${shared/filter_chain}
)
SELECT verdict AS old_verdict, new_verdict, count(*) AS requests, count(DISTINCT client_ip) AS clients,
    min(record_id) AS first_record_id
FROM ${shared/judged_requests} JOIN proposed USING (record_id)
GROUP BY ALL
