WITH steps AS (
    SELECT {cip: client_ip, ua: http_user_agent} AS owner, record_id AS step_id, instant, seconds, size
    FROM ${shared/judged_requests}
    WHERE verdict = 'kept'
)
SELECT owner.cip, owner.ua, min(instant) AS started_at, max(instant) AS ended_at, count(*) AS hits,
    CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes
FROM ${shared/visit_numbers}
GROUP BY owner, visit_no
