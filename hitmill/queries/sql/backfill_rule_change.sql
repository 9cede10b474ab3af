WITH before AS MATERIALIZED ${shared/judged_lines}, delivered AS (
    SELECT file_id, line_no, true AS delivered
    FROM (
        SELECT file_id, line_no, (row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1) // 600 AS batch_no
        FROM before
        WHERE readable AND sound AND verdict = 'kept'
    ) ANTI JOIN (FROM tracker_replies WHERE attempt = 1 AND http_status <> 200) USING (file_id, batch_no)
), after AS (
    WITH records AS (SELECT *, file_id || ':' || line_no AS subject, 0 AS scope FROM ${shared/parsed_lines}),
        rules AS ${shared/proposed_rules}
    SELECT file_id, line_no, verdict AS new_verdict
    FROM ${shared/filter_chain}
    QUALIFY bool_and(verdict NOT IN ('malformed', 'error')) OVER (PARTITION BY file_id)
)
SELECT file_id, line_no, if(new_verdict = 'kept', 'send', 'retract') AS action, verdict AS old_verdict, new_verdict,
    if(new_verdict = 'kept', (row_number() OVER (PARTITION BY file_id, new_verdict ORDER BY line_no) - 1) // 600, NULL)
        AS batch_no,
    hit.url, hit.cip, hit.cdt
FROM before JOIN after USING (file_id, line_no) LEFT JOIN delivered USING (file_id, line_no)
WHERE readable AND (new_verdict = 'kept') = (delivered IS NULL)
